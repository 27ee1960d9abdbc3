"""Page-number pagination for listings whose length is not known in advance.

All unfinished listings are fetched together, in rounds with exponentially growing page windows.
The number of Spark jobs is therefore logarithmic in the length of the longest listing, and a
single long listing is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import variants
from farelake.operators.frames import union_by_name, with_column_computed_once
from farelake.operators.joins import broadcast_if_small
from farelake.session import materialized
from farelake.sources.http import OK

# Stop reasons. The first two mark success for page-number and token pagination, respectively.
EMPTY_PAGE = "empty_page"
END = "end"
NO_RESPONSE = "no_answer"
ERROR_STATUS = "error_status"
BAD_BODY = "bad_body"

_PAGES_PER_WINDOW = 4096
_MAX_PAGE_NO = 2**31 - 1

# Takes requests (the listing's key columns and `page_no`) and returns each with its `attempts`,
# `outcome` and `body_text`. Implemented by `Client.fetch` and `ResponseArchive.fetch`.
PageFetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PaginationResult:
    """The fetched pages and pagination status of a set of listings.

    `stops` has one row per listing, with the `stop_page` and `stop_reason` at which it ended.
    Both are null while the listing is unfinished. Any reason other than 'empty_page' or 'end'
    means that pagination failed.
    """

    keys: Sequence[str]
    pages: DataFrame
    stops: DataFrame

    def complete(self) -> PaginationResult:
        """Filter to the listings that completed successfully."""
        return self.only(self.stops.filter(F.col("stop_reason").isin(EMPTY_PAGE, END)))

    def only(self, stops: DataFrame) -> PaginationResult:
        """Filter to the listings in the given subset of `stops`."""
        return PaginationResult(self.keys, self.pages, stops)

    def records(self) -> DataFrame:
        """Explode pages before the stop page into one variant `record` per row, with its position."""
        records = F.posexplode("records").alias("item_no", "record")
        return self._data_pages().select(*self.keys, "page_no", records)

    def deliveries(self) -> DataFrame:
        """Return the records as JSON documents to normalize, for APIs with no declared schema.

        Delivery IDs sort by position, so later records in a listing take precedence in a merge.
        """
        position = [
            F.lpad(F.col(name).cast("string"), 10, "0")
            for name in ("page_no", "item_no")
        ]
        return self.records().select(
            F.concat_ws("/", *self.keys, *position).alias("delivery_id"),
            *self.keys,
            F.to_json("record").alias("doc_text"),
        )

    def status(self) -> DataFrame:
        """Return `stops` with each listing's `record_count` before its stop page."""
        record_count = F.sum(F.size("records")).alias("record_count")
        counts = self._data_pages().groupBy(*self.keys).agg(record_count)
        return self.stops.join(counts, list(self.keys), "left").fillna(
            0, "record_count"
        )

    def _data_pages(self) -> DataFrame:
        joined = self.pages.join(broadcast_if_small(self.stops), list(self.keys))
        return joined.filter("stop_page IS NULL OR page_no < stop_page")


@dataclass(frozen=True)
class Paginator:
    """Reads listings using `fetch`, from `first_page` up to the first page without records.

    The first round requests `first_window` pages per listing, and each later round multiplies
    the window size by `growth`. Pages past the end of a listing are discarded.
    """

    fetch: PageFetcher
    first_page: int = 1
    first_window: int = 4
    growth: int = 2

    def read(self, listings: DataFrame) -> PaginationResult:
        """Fetch all pages of each listing. Each row of `listings` is a non-null listing key."""
        keys, results = listings.columns, []
        start_page = self.first_page
        window_size = self.first_window
        while not results or not listings.isEmpty():
            page_range = (start_page, min(start_page + window_size - 1, _MAX_PAGE_NO))
            results.append(
                self.read_windows(
                    _generate_page_requests(listings, *page_range), keys, page_range
                )
            )
            listings = results[-1].stops.filter("stop_page IS NULL").select(*keys)
            start_page = start_page + window_size
            window_size = window_size * self.growth
        stops = union_by_name(result.stops for result in results).filter(
            "stop_page IS NOT NULL"
        )
        return PaginationResult(
            keys, union_by_name(result.pages for result in results), stops
        )

    def read_windows(
        self, windows: DataFrame, keys: Sequence[str], page_range: tuple[int, int]
    ) -> PaginationResult:
        """Fetch each listing from `first_page` to `last_page`, both within `page_range`.

        Pages are materialized before downstream processing, so a later executor loss never
        triggers a second API call that could return a different response.
        """
        requests = windows.withColumn(
            "page_no", F.explode(F.sequence("first_page", "last_page"))
        )
        # This filter removes no rows, but enables predicate pushdown for table-backed fetchers.
        requests = requests.filter(F.col("page_no").between(*page_range))
        responses = self.fetch(requests.select(*keys, "page_no"))
        pages = materialized(
            _parse_responses(responses).select(
                *keys, "page_no", "stop_reason", "records"
            )
        )

        is_stop = F.col("stop_reason").isNotNull()
        stop_struct = F.struct(F.col("page_no").alias("stop_page"), "stop_reason")
        stops = pages.groupBy(*keys).agg(
            F.min(F.when(is_stop, stop_struct)).alias("stop")
        )
        stops = materialized(stops.select(*keys, "stop.*"))
        return PaginationResult(keys, pages.filter(~is_stop).drop("stop_reason"), stops)


def _generate_page_requests(listings: DataFrame, first: int, last: int) -> DataFrame:
    """Build windows covering pages `first` to `last`; large ranges are split and repartitioned."""
    if last - first < _PAGES_PER_WINDOW:
        return listings.withColumns(
            {"first_page": F.lit(first), "last_page": F.lit(last)}
        )
    windows = listings.selectExpr(
        "*", f"explode(sequence({first}, {last}, {_PAGES_PER_WINDOW})) AS first_page"
    ).selectExpr(
        "*",
        f"first_page + least({_PAGES_PER_WINDOW - 1}, {last} - first_page) AS last_page",
    )
    return windows.repartition(listings.sparkSession.sparkContext.defaultParallelism)


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Add `records`, and a `stop_reason` unless the body is a non-empty JSON array of objects."""
    parsed = variants.with_parsed_json(responses, "body", "body_text")
    stop_reason = (
        F.when(F.col("attempts") == 0, NO_RESPONSE)
        .when(F.col("outcome") != OK, ERROR_STATUS)
        .when(F.col("records").isNull(), BAD_BODY)
        .when(F.size("records") == 0, EMPTY_PAGE)
        .when(~F.forall("records", variants.is_object), BAD_BODY)
    )
    with_records = with_column_computed_once(
        parsed, "records", variants.elements(F.col("body"))
    )
    return with_records.withColumn("stop_reason", stop_reason)
