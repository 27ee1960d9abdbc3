"""Read listings that use token-based pagination."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions import variants
from farelake.operators.frames import with_column_computed_once
from farelake.operators.joins import broadcast_if_small
from farelake.session import materialized
from farelake.sources.http import OK, Client, Response
from farelake.sources.paging import BAD_BODY, END, PaginationResult

FAILED, LOOP = "failed", "loop"

_STEP_SCHEMA = (
    "step_no int, attempts int, outcome string, body_text string, ending string"
)

TokenExtractor = Callable[[Response], str | None]

# Takes listings and returns one row per page request, with the listing's keys and `_STEP_SCHEMA`.
# Implemented by `follow_tokens` bound to a client, and by its archive-backed equivalent.
TokenPaginator = Callable[[DataFrame], DataFrame]


def make_field_token_extractor(name: str) -> TokenExtractor:
    """Return an extractor that reads the next page token from the JSON body field `name`."""

    def extract_token(response: Response) -> str | None:
        try:
            token = json.loads(response.body)[name]
        except (ValueError, TypeError, KeyError, RecursionError):
            return None
        return None if token is None else str(token)

    return extract_token


def make_header_token_extractor(name: str) -> TokenExtractor:
    """Return an extractor that reads the next page token from the response header `name`."""
    return lambda response: (response.headers or {}).get(name.lower())


def follow_tokens(
    client: Client, next_token: TokenExtractor, listings: DataFrame
) -> DataFrame:
    """Fetch each listing page by page, extracting the next page token from each response.

    The sender receives the token in the request's `page_token`, which is null for the first page.
    Each token comes from the previous response, so a listing's pages are fetched sequentially and
    only separate listings run in parallel. Pages are emitted as they arrive. Pagination stops at
    a failed request, or with an `ending` of 'end' (no next token) or 'loop' (repeated token).
    """

    def paginate(listing: dict, send: Callable[[dict], dict]) -> Iterator[dict]:
        token, seen_tokens = None, set()
        for step_no in count(1):
            page = (
                listing | send(listing | {"page_token": token}) | {"step_no": step_no}
            )
            token = next_token(page["response"]) if page["outcome"] == OK else None
            stop_reason = (
                END if token is None else LOOP if token in seen_tokens else None
            )
            yield page | {"ending": stop_reason}
            if stop_reason:
                return
            seen_tokens.add(token)

    schema = StructType(
        listings.schema.fields + StructType.fromDDL(_STEP_SCHEMA).fields
    )
    return client.run(listings, paginate, schema)


def read_with_token_pagination(
    paginator: TokenPaginator, listings: DataFrame, records_path: Sequence[str] = ()
) -> PaginationResult:
    """Read listings whose responses contain a possibly empty array of objects at `records_path`.

    The stop reason is 'end' on success, and otherwise 'failed', 'bad_body' or 'loop'. Each row of
    `stops` also includes the total `attempts` up to that point and the listing's `page_count`.
    """
    keys = listings.columns
    parsed = variants.with_parsed_json(paginator(listings), "body", "body_text")
    records = variants.elements(variants.get_at_path(F.col("body"), records_path))
    error_reason = F.when(F.col("outcome") != OK, FAILED).when(
        ~F.forall("records", variants.is_object).eqNullSafe(True), BAD_BODY
    )
    # Materialize the pages immediately so that executor loss never triggers repeat API calls.
    pages = materialized(
        with_column_computed_once(parsed, "records", records).select(
            *keys,
            F.col("step_no").alias("page_no"),
            "attempts",
            "records",
            error_reason.isNull().alias("is_accepted"),
            F.coalesce(error_reason, "ending").alias("stop_reason"),
        )
    )
    stop_struct = F.when(
        F.col("stop_reason").isNotNull(), F.struct("page_no", "stop_reason")
    )
    last_pages = materialized(
        pages.groupBy(*keys).agg(F.min(stop_struct).alias("last"))
    )
    stops = (
        pages.join(broadcast_if_small(last_pages), keys)
        .filter("page_no <= last.page_no")
        .groupBy(*keys, F.col("last.stop_reason").alias("stop_reason"))
        .agg(
            F.sum("attempts").alias("attempts"),
            F.count_if("is_accepted").alias("page_count"),
        )
        .withColumn("stop_page", F.col("page_count") + 1)
    )
    return PaginationResult(
        keys, pages.select(*keys, "page_no", "records"), materialized(stops)
    )
