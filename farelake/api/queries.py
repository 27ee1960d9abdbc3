"""Ride API loads that replay archived responses from a data directory into a scratch namespace."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.api.loads import (
    LOG_SUFFIX,
    load_by_token,
    load_poll,
    load_poll_incrementally,
)
from farelake.api.rides import (
    POSITION_COLUMNS,
    RIDE_COLUMNS,
    get_latest_complete_listings,
    sum_revenue_by_payment_type,
    parse_rides,
)
from farelake.nested.loader import summarize_schema_evolution, load_documents
from farelake.operators.frames import union_with_tag
from farelake.session import cached, run_concurrently, create_scratch_dir
from farelake.sources.archive import ResponseArchive, replay_attempt
from farelake.sources.datasets import read_table, split_into_loads
from farelake.sources.http import Client
from farelake.sources.paging import PaginationResult, Paginator
from farelake.sources.resources import Record, resource
from farelake.tables.loads import LOAD_PARTITION
from farelake.tables.table import Table
from farelake.tables.warehouse import Warehouse


def api_load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each poll, overwriting feeds that have a complete listing, and return the rides."""
    rides_table = _load_each_poll(spark, data_dir, load_poll)
    return rides_table.read().select(*POSITION_COLUMNS, *RIDE_COLUMNS)


def api_load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each poll incrementally using per-feed watermarks and return the rides."""
    rides_table = _load_each_poll(spark, data_dir, load_poll_incrementally)
    return rides_table.read().select(*POSITION_COLUMNS, *RIDE_COLUMNS)


def api_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each poll incrementally and return the per-listing log of loaded and skipped rows."""
    rides_table = _load_each_poll(spark, data_dir, load_poll_incrementally)
    return rides_table.beside(LOG_SUFFIX).read().drop(LOAD_PARTITION)


def api_listing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through every listing and report where and why it stopped."""
    return _read_all_listings(spark, data_dir).status()


def api_follow_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each listing's page tokens until the last page, a dangling token or a cycle."""
    return _read_response_archive(spark, data_dir).token_chains()


def api_load_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every listing using token pagination with retries, and report how each one ended."""
    archive = _read_response_archive(spark, data_dir)
    paginate = partial(
        archive.follow_tokens, Client(replay_attempt, sleep=lambda seconds: None)
    )
    return load_by_token(
        Warehouse.scratch(spark).table("rides"), archive.listings(), paginate
    )


def fetch_with_retries(
    spark: SparkSession, data_dir: str, max_attempts: int = 3
) -> DataFrame:
    """Replay every recorded request through the retrying client, skipping backoff delays."""
    client = Client(replay_attempt, max_attempts, sleep=lambda seconds: None)
    return _read_response_archive(spark, data_dir).replay_retries(client)


@resource(
    "response_id bigint, item_no int, vendor_name string, payment_type string, total_amt double"
)
def ride_payments(response: Record) -> Iterator[Record]:
    """Yield the vendor, payment type and total amount of each ride in a response."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def string_or_none(value: object) -> str | None:
        return (
            value.encode(errors="replace").decode() if isinstance(value, str) else None
        )

    def float_or_none(value: object) -> float | None:
        return value if isinstance(value, float) else None

    try:
        page = json.loads(
            response["body_text"] or "", parse_int=float, parse_constant=reject_constant
        )
    except (ValueError, RecursionError):
        return
    if isinstance(page, list) and all(isinstance(ride, dict) for ride in page):
        for item_no, ride in enumerate(page):
            yield {
                "response_id": response["response_id"],
                "item_no": item_no,
                "vendor_name": string_or_none(ride.get("vendor_name")),
                "payment_type": string_or_none(ride.get("Payment_Type")),
                "total_amt": float_or_none(ride.get("Total_Amt")),
            }


def run_resource_per_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a record generator once per successful response and return its records."""
    return ride_payments.run(
        _read_response_archive(spark, data_dir)
        .successes()
        .select("response_id", "body_text")
    )


def _read_response_archive(spark: SparkSession, data_dir: str) -> ResponseArchive:
    return ResponseArchive(read_table(spark, data_dir, "api_responses"))


def _read_all_listings(spark: SparkSession, data_dir: str) -> PaginationResult:
    archive = _read_response_archive(spark, data_dir)
    return archive.pager().read(archive.listings())


def _read_latest_listings(spark: SparkSession, data_dir: str) -> PaginationResult:
    return get_latest_complete_listings(_read_all_listings(spark, data_dir))


def _load_each_poll(
    spark: SparkSession,
    data_dir: str,
    load_fn: Callable[[Table, DataFrame, Paginator], DataFrame],
) -> Table:
    """Run `load_fn` on each poll in order. With no polls, an empty load creates the tables."""
    table = Warehouse.scratch(spark).table("rides")
    responses = _read_response_archive(spark, data_dir).responses
    for poll in dict(split_into_loads(responses, F.col("poll_no"))).values() or [
        responses
    ]:
        archive = ResponseArchive(poll)
        load_fn(table, archive.listings(), archive.pager())
    return table
