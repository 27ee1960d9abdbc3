"""Load one poll of the ride API in replace, append or incremental mode.

A poll is a DataFrame of listings, each with a `feed_id` and a `poll_no`. An incomplete listing
is reported and leaves its feed's data unchanged, while the other feeds are still loaded.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.api.rides import (
    LISTING_KEYS,
    POSITION_COLUMNS,
    RIDE_COLUMNS,
    parse_records,
    parse_rides,
)
from farelake.changes.cursor import LOAD_STATUSES, IncrementalTable
from farelake.changes.merge import replace_groups
from farelake.functions.money import exact_sum
from farelake.functions.text_types import typed_literal
from farelake.nested.names import snake_case
from farelake.session import run_concurrently, scratch_scope
from farelake.sources.paging import EMPTY_PAGE, Paginator
from farelake.sources.tokens import TokenPaginator, read_with_token_pagination
from farelake.tables.loads import (
    APPEND,
    KEY_BUCKETS,
    LOAD_ID,
    REPLACE,
    ROW_ID,
    new_load_id,
    read_load,
    write_load,
)
from farelake.tables.table import Table

DEFAULT_CURSOR = "Trip_Dropoff_DateTime"
DEFAULT_INITIAL_VALUE = "2009-06-15"

LISTINGS_SUFFIX = "_listings"
LOG_SUFFIX = "_log"


@scratch_scope()
def load_poll(
    table: Table,
    poll: DataFrame,
    pager: Paginator,
    disposition: str = REPLACE,
    feed_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Load each complete listing, replacing or appending to its feed's rows per `disposition`.

    A replace rewrites only the affected feeds' buckets. A new table gets `feed_buckets` buckets.
    Returns each listing's stop page and reason, which are also written to `<table>_listings`.
    """
    if disposition not in (REPLACE, APPEND):
        raise ValueError(
            f"rides have no key, so they cannot be loaded by {disposition!r}"
        )
    load_id = new_load_id()
    listings = pager.read(poll)
    complete_listings = listings.complete()
    rides = _with_row_and_load_ids(parse_rides(complete_listings), load_id)

    def write_rides() -> None:
        if disposition == REPLACE:
            replace_groups(
                table,
                rides,
                complete_listings.stops.select("feed_id"),
                load_id,
                feed_buckets,
            )
        else:
            write_load(table, rides, load_id)

    status_table = table.beside(LISTINGS_SUFFIX)
    run_concurrently(
        table.spark,
        [write_rides, lambda: write_load(status_table, listings.status(), load_id)],
    )
    return read_load(status_table, load_id)


@scratch_scope()
def load_by_token(
    table: Table,
    listings: DataFrame,
    walker: TokenPaginator,
    records_path: Sequence[str] = (),
) -> DataFrame:
    """Load token-paginated listings, replacing the existing rows of each complete listing.

    Returns each listing's end reason and load totals, which are also written to `<table>_listings`.
    """
    load_id = new_load_id()
    fetched_listings = read_with_token_pagination(walker, listings, records_path)
    complete_listings = fetched_listings.complete()
    keys = list(LISTING_KEYS)
    rides = _with_row_and_load_ids(parse_rides(complete_listings), load_id)
    replace_groups(table, rides, complete_listings.stops.select(*keys), load_id)

    aggregates = (
        F.count("*").alias("stored_rows"),
        exact_sum("total_amt").alias("total_amt"),
    )
    load_totals = read_load(table, load_id).groupBy(*keys).agg(*aggregates)
    listing_status = fetched_listings.stops.selectExpr(
        *keys, "stop_reason AS end_reason", "attempts", "page_count"
    )
    status_table = table.beside(LISTINGS_SUFFIX)
    write_load(
        status_table,
        listing_status.join(load_totals, keys, "left").fillna(0, "stored_rows"),
        load_id,
    )
    return read_load(status_table, load_id)


@scratch_scope()
def load_poll_incrementally(
    table: Table,
    poll: DataFrame,
    pager: Paginator,
    cursor_field: str = DEFAULT_CURSOR,
    initial_value: str = DEFAULT_INITIAL_VALUE,
) -> DataFrame:
    """Append new rides at or after each feed's stored watermark, then advance the watermarks.

    Returns one log row per listing, which is also written to `<table>_log`.
    """
    start_time = time.monotonic()
    load_id = new_load_id()
    cursor_col = snake_case(cursor_field)
    if cursor_col not in RIDE_COLUMNS:
        raise ValueError(f"rides have no field {cursor_field!r}")
    initial_watermark = typed_literal(initial_value, RIDE_COLUMNS[cursor_col])
    target = IncrementalTable(
        table, ["feed_id"], cursor_col, initial_watermark, content=list(RIDE_COLUMNS)
    )

    listings = pager.read(poll)
    load_stats = target.append_new(
        parse_records(listings.complete().records(), [cursor_col]),
        load_id,
        to_rows=lambda df: _with_row_and_load_ids(
            parse_records(df).drop("record"), load_id
        ),
    )

    count_cols = [f"{row_status}_rows" for row_status in LOAD_STATUSES]
    load_status = (
        F.when(F.col("stop_reason") != EMPTY_PAGE, "failed")
        .when(F.col("loaded_rows") > 0, "loaded")
        .otherwise("nothing_new")
    )
    listing_stats = listings.stops.join(load_stats, "feed_id", "left").fillna(
        0, count_cols
    )
    log_entries = target.with_marks(listing_stats, "mark_after").select(
        *LISTING_KEYS,
        load_status.alias("load_status"),
        F.expr(" + ".join(count_cols)).alias("fetched_rows"),
        *count_cols,
        "first_loaded",
        "mark_after",
        F.lit(time.monotonic() - start_time).alias("elapsed_seconds"),
    )
    log_table = table.beside(LOG_SUFFIX)
    write_load(log_table, log_entries, load_id)
    return read_load(log_table, load_id)


def _with_row_and_load_ids(rides: DataFrame, load_id: str) -> DataFrame:
    row_id = F.md5(F.concat_ws("/", F.lit(load_id), *POSITION_COLUMNS))
    return rides.withColumns({ROW_ID: row_id, LOAD_ID: F.lit(load_id)})
