"""Watch a landing directory for monthly CSV files."""

from __future__ import annotations

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.feeds import FEEDS
from farelake.ingest.monthly import create_raw_table, load_months
from farelake.ingest.months import parse_monthly_paths
from farelake.session import run_concurrently
from farelake.streaming.batches import (
    FILES_PER_BATCH,
    StreamConfig,
    start_batch_load_stream,
    read_queue,
)
from farelake.tables.warehouse import Warehouse

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_monthly_files(
    landing_dir: str,
    warehouse: Warehouse,
    config: StreamConfig,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load each new green or yellow taxi file into its service's table exactly once.

    The stream reads only file paths, never file contents. Each micro-batch uses the same
    monthly load as a backfill, so large files are still read in parallel and a replayed batch
    overwrites the months it previously loaded.
    """
    for feed in FEEDS:
        create_raw_table(warehouse, feed)
    arrivals = read_queue(
        warehouse.spark, landing_dir, _LISTING_SCHEMA, files_per_batch, "binaryFile"
    )
    return start_batch_load_stream(
        arrivals.select("_metadata.file_path"), warehouse, config, _load_files
    )


def _load_files(warehouse: Warehouse, arrivals: DataFrame, load_id: str) -> None:
    files = parse_monthly_paths(unquote(row.file_path) for row in arrivals.collect())
    load_tasks = [
        partial(load_months, warehouse.table(feed.table), feed.service, feed_files)
        for feed in FEEDS
        if (feed_files := [file for file in files if file.service == feed.service])
    ]
    run_concurrently(warehouse.spark, load_tasks)
