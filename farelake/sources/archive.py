"""Replay API requests from a table of recorded responses.

Archived raw responses allow a load to be rebuilt or audited without calling the API again.
The archive serves the same requests as the live client, using a join instead of HTTP calls.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from http import HTTPStatus
from typing import Any, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.operators.chains import walk_chains
from farelake.operators.frames import estimate_source_sizes, union_by_name
from farelake.operators.ranking import first_per_key
from farelake.session import materialized
from farelake.sources.http import GAVE_UP, OK, OUTCOME_SCHEMA, Client, Response
from farelake.sources.paging import END, Paginator
from farelake.sources.tokens import LOOP, make_header_token_extractor
from farelake.tables.layout import DerivedColumn, Layout
from farelake.tables.table import Table

# Requesting a missing page from an archive is cheap, so start with a large page window.
INITIAL_REPLAY_WINDOW = 32
REPLAY_GROWTH_FACTOR = 8

# Hash of the feed ID scaled to [0, 1), which gives feeds a deterministic pseudo-random order.
FEED_HASH_FRACTION = DerivedColumn(
    "feed_lot", "hash({}) / 4294967296D + 0.5D", ("feed_id",)
)

_TOKEN_HEADER = "next-token"
_NO_RESPONSE_DEFAULTS = {"attempts": 0, "outcome": GAVE_UP}


def replay_attempt(
    request: Mapping[str, Any], attempt: int, token: str | None
) -> Response | None:
    """Return the `recorded` response for `attempt`, or None if absent. Used as a client sender."""
    if attempt > len(request["recorded"]):
        return None
    recorded = request["recorded"][attempt - 1]
    response_fields = (
        recorded[name] for name in ("http_status", "retry_after", "body_text")
    )
    return Response(
        *response_fields, headers={_TOKEN_HEADER: recorded.get("next_token")}
    )


@dataclass(frozen=True)
class ResponseArchive:
    """Recorded API responses for paginated listings identified by the `keys` columns.

    Each row has the listing's keys, `page_no`, `page_token`, `next_token`, `http_status`,
    `retry_after`, `body_text` and a unique `response_id` that orders a request's responses.
    """

    responses: DataFrame
    keys: Sequence[str] = ("feed_id", "poll_no")

    def listings(self) -> DataFrame:
        """Return the distinct keys of listings with at least one recorded response."""
        return self.responses.select(*self.keys).distinct()

    def successes(self) -> DataFrame:
        """Return the responses with HTTP status 200."""
        return self.responses.filter(F.col("http_status") == HTTPStatus.OK.value)

    def pager(self, first_page: int = 1) -> Paginator:
        """Create a paginator that reads from this archive."""
        return Paginator(
            self.fetch, first_page, INITIAL_REPLAY_WINDOW, REPLAY_GROWTH_FACTOR
        )

    def answers(self) -> DataFrame:
        """Deduplicate to one response per page request, preferring the first successful one."""
        page_keys = [*self.keys, "page_no"]
        is_ok = F.col("http_status").eqNullSafe(HTTPStatus.OK.value)
        return first_per_key(
            self.responses, page_keys, [is_ok.desc(), F.col("response_id")]
        ).select(
            *page_keys,
            F.lit(1).alias("attempts"),
            F.when(is_ok, OK).alias("outcome"),
            F.when(is_ok, F.col("body_text")).alias("body_text"),
        )

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Join page requests to responses. Scans the whole archive, unlike `BucketedResponses`."""
        return requests_df.join(self.answers(), requests_df.columns, "left").fillna(
            _NO_RESPONSE_DEFAULTS
        )

    def replay_retries(self, client: Client) -> DataFrame:
        """Replay each request's recorded responses through the retry logic of `client`."""
        requests_df = self._recorded_attempts(client, "page_no").drop("response_id")
        return replace(client, send=replay_attempt).fetch(
            requests_df, unreturned=["recorded"]
        )

    def follow_tokens(self, client: Client, listings_df: DataFrame) -> DataFrame:
        """Return the requests that `client` would make to paginate `listings_df` by token.

        Attempts for all tokens are replayed in parallel and the token chain is then traversed
        with joins, so even a single long listing is distributed across the cluster.
        """
        extract_next_token = make_header_token_extractor(_TOKEN_HEADER)

        def replay_request(request: dict, send: Callable[[dict], dict]) -> list[dict]:
            result = request | send(request)
            is_ok = result["outcome"] == OK
            return [
                result
                | {
                    "next_token": (
                        extract_next_token(result["response"]) if is_ok else None
                    )
                }
            ]

        keys = list(self.keys)
        filtered_archive = replace(
            self, responses=self.responses.join(listings_df, keys, "left_semi")
        )
        requests_df = filtered_archive._recorded_attempts(
            client, "page_token", "next_token"
        )
        result_schema = StructType.fromDDL(f"{OUTCOME_SCHEMA}, next_token string")
        schema = StructType(
            requests_df.drop("recorded").schema.fields + result_schema.fields
        )
        responses_df = materialized(
            replace(client, send=replay_attempt).run(
                requests_df, replay_request, schema
            )
        )
        steps_df = self._walk(responses_df).join(
            responses_df.drop(*keys), "response_id"
        )
        # A page with no recorded response, including the first page, counts as a failed request.
        dangling_df = steps_df.filter("end_reason = 'dangling'").select(
            *keys, "step_no"
        )
        missing_first_page_df = listings_df.join(
            responses_df.filter("page_token IS NULL"), keys, "left_anti"
        )
        no_response_df = union_by_name(
            [dangling_df, missing_first_page_df.withColumn("step_no", F.lit(0))]
        )
        return (
            union_by_name(
                [steps_df, no_response_df.withColumn("step_no", F.col("step_no") + 1)]
            )
            .withColumn("ending", F.nullif("end_reason", F.lit("dangling")))
            .fillna(_NO_RESPONSE_DEFAULTS)
        )

    def token_chains(self) -> DataFrame:
        """Return the responses reachable by following `next_token` from the first page.

        The last row of each listing has an `end_reason` of 'end', 'dangling' or 'loop'.
        """
        page_keys = [*self.keys, "page_token"]
        successful_df = self.successes().select(*page_keys, "response_id", "next_token")
        return self._walk(
            first_per_key(successful_df, page_keys, [F.col("response_id")])
        )

    def _recorded_attempts(
        self, client: Client, page_column: str, *extra_columns: str
    ) -> DataFrame:
        """Collect the first `client.max_attempts` responses per listing and `page_column`."""
        request_keys = [*self.keys, page_column]
        attempt = F.row_number().over(
            Window.partitionBy(*request_keys).orderBy("response_id")
        )
        response_struct = F.struct(
            "attempt", "http_status", "retry_after", "body_text", *extra_columns
        )
        return (
            self.responses.withColumn("attempt", attempt)
            .filter(F.col("attempt") <= client.max_attempts)
            .groupBy(*request_keys)
            .agg(
                F.min("response_id").alias("response_id"),
                F.sort_array(F.collect_list(response_struct)).alias("recorded"),
            )
        )

    def _walk(self, responses_df: DataFrame) -> DataFrame:
        """Traverse each listing's token chain in `responses_df`, which has one row per token."""
        next_pages_df = responses_df.selectExpr(
            *self.keys, "page_token AS next_token", "response_id AS next_node"
        )
        links_df = responses_df.join(
            next_pages_df, [*self.keys, "next_token"], "left"
        ).select(
            *self.keys,
            F.col("response_id").alias("node"),
            "next_node",
            F.isnull("page_token").alias("is_first"),
            F.when(F.isnull("next_token"), END)
            .when(F.isnull("next_node"), "dangling")
            .otherwise(LOOP)
            .alias("ending"),
        )
        return walk_chains(links_df, self.keys).selectExpr(
            *self.keys,
            "step_no",
            "node AS response_id",
            "if(is_last, ending, NULL) AS end_reason",
        )


@dataclass(frozen=True)
class BucketedResponses:
    """Archived responses, deduplicated once and stored in buckets by feed hash range."""

    table: Table

    @classmethod
    def of(
        cls, archive: ResponseArchive, table: Table, bucket_bytes: int = 256 << 20
    ) -> Self:
        """Overwrite `table` with the deduplicated responses, in buckets of about `bucket_bytes`."""
        num_buckets = min(
            math.ceil(sum(estimate_source_sizes(archive.responses)) / bucket_bytes),
            1 << 20,
        )
        formula = f"int(({FEED_HASH_FRACTION.formula}) * {num_buckets})"
        bucket_column = DerivedColumn(
            "feed_bucket", formula, FEED_HASH_FRACTION.sources
        )
        table.replace(
            archive.answers(), Layout((bucket_column.name,), derived=(bucket_column,))
        )
        return cls(table)

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Join page requests to responses, reading only the buckets of the requested feeds."""
        layout = self.table.layout()
        pruned_df = self.table.read().filter(
            layout.selects(layout.partitions_of(requests_df))
        )
        responses_df = pruned_df.drop(*layout.partition_by)
        return requests_df.join(responses_df, requests_df.columns, "left").fillna(
            _NO_RESPONSE_DEFAULTS
        )
