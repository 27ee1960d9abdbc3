"""Streaming queries that read tables in a data directory and write to a scratch namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.api.rides import sum_revenue_by_page
from farelake.session import create_scratch_dir
from farelake.sources.archive import ResponseArchive, BucketedResponses
from farelake.sources.datasets import read_table
from farelake.sources.paging import Paginator
from farelake.streaming.pages import PageStream
from farelake.tables.warehouse import Warehouse


def stream_api_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the first poll's listings, restart to load the rest, and sum revenue by page."""
    archive = ResponseArchive(read_table(spark, data_dir, "api_responses"))
    warehouse = Warehouse.scratch(spark)
    paginator = Paginator(
        BucketedResponses.of(archive, warehouse.table("answers")).fetch,
        first_window=8,
        growth=8,
    )
    stream = PageStream(warehouse, "rides", paginator, create_scratch_dir(spark))
    for listings in (archive.listings().filter("poll_no <= 1"), archive.listings()):
        stream.enqueue(listings)
        stream.drain()
    return sum_revenue_by_page(warehouse.read("rides"))
