"""Stream a paginated API into the lake with a bounded number of pages per micro-batch.

There may be millions of listings, so per-listing progress cannot be stored in a stream offset.
It is tracked in a queue table instead, with one row per page window to fetch. The stream reads
that queue, and each micro-batch enqueues the next window of every unfinished listing. The stream
has caught up when a batch enqueues nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.api.rides import LISTING_KEYS, POSITION_COLUMNS, RIDE_COLUMNS, parse_rides
from farelake.functions.macros import format_schema_ddl
from farelake.operators.frames import semi_join, anti_join
from farelake.session import materialized, run_concurrently
from farelake.sources.archive import FEED_HASH_FRACTION
from farelake.sources.paging import Paginator
from farelake.streaming.batches import (
    StreamConfig,
    create_file_stream_reader,
    start_batch_load_stream,
)
from farelake.tables.layout import Layout
from farelake.tables.loads import (
    LOAD_LAYOUT,
    LOAD_PARTITION,
    with_load_partition,
    new_load_id,
    write_load,
)
from farelake.tables.warehouse import Warehouse

QUEUE_SUFFIX = "_page_queue"

_RECORD_SCHEMA = format_schema_ddl(
    {**POSITION_COLUMNS, **RIDE_COLUMNS, LOAD_PARTITION: "string"}
)


@dataclass(frozen=True)
class PageStream:
    """Writes each queued listing's records to the table `name`, loading each page exactly once.

    A micro-batch reads at most `files_per_batch` queue files of `windows_per_file` windows each.
    The window size grows from `pager.first_window` up to `max_window` pages. If a listing fails
    partway through, the pages before the failure are retained.
    """

    warehouse: Warehouse
    name: str
    pager: Paginator
    checkpoint: str
    files_per_batch: int = 16
    windows_per_file: int = 2_000
    max_window: int = 4_096

    def enqueue(self, listings: DataFrame) -> None:
        """Enqueue the first page window of each listing, skipping previously enqueued listings."""
        queue = self.warehouse.file_table(self.name + QUEUE_SUFFIX)
        if queue.exists():
            listings = anti_join(
                listings, self.warehouse.read(queue.name), LISTING_KEYS
            )
        first_page = self.pager.first_page
        window_bounds = {
            "first_page": F.lit(first_page),
            "last_page": F.lit(first_page + self.pager.first_window - 1),
        }
        self._queue_windows(
            self.warehouse, listings.withColumns(window_bounds), new_load_id()
        )

    def drain(self) -> None:
        """Resume the stream from its checkpoint and run until every queued listing has ended."""
        self.warehouse.table(self.name).create(
            StructType.fromDDL(_RECORD_SCHEMA), LOAD_LAYOUT
        )
        reader = create_file_stream_reader(self.warehouse.spark, self.files_per_batch)
        windows = reader.table(self.warehouse.sql_name(self.name + QUEUE_SUFFIX))
        config = StreamConfig(self.checkpoint, interval="0 seconds")
        query = start_batch_load_stream(
            windows, self.warehouse, config, self._read_windows
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def _read_windows(
        self, warehouse: Warehouse, batch_df: DataFrame, load_id: str
    ) -> None:
        windows = materialized(batch_df)
        page_range = windows.agg(F.min("first_page"), F.max("last_page")).first()
        result = self.pager.read_windows(windows, LISTING_KEYS, page_range)
        unfinished = semi_join(
            windows, result.stops.filter("stop_page IS NULL"), LISTING_KEYS
        )
        size_expr = f"least((last_page - first_page + 1) * {self.pager.growth}, {self.max_window})"
        next_windows = unfinished.selectExpr(
            *LISTING_KEYS,
            "last_page + 1 AS first_page",
            f"last_page + {size_expr} AS last_page",
        )
        run_concurrently(
            warehouse.spark,
            [
                lambda: write_load(
                    warehouse.table(self.name), parse_rides(result), load_id
                ),
                lambda: self._queue_windows(warehouse, next_windows, load_id),
            ],
        )

    def _queue_windows(
        self, warehouse: Warehouse, windows: DataFrame, load_id: str
    ) -> None:
        """Enqueue windows, clustered by feed hash so each batch reads few response buckets."""
        layout = Layout(
            partition_by=(LOAD_PARTITION,),
            cluster_by=(FEED_HASH_FRACTION.name,),
            rows_per_file=self.windows_per_file,
            derived=(FEED_HASH_FRACTION,),
        )
        queue = warehouse.file_table(self.name + QUEUE_SUFFIX)
        queue.overwrite_partitions(with_load_partition(windows, load_id), layout)
