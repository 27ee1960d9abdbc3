"""Readers for a data directory with one `<table>.parquet` file or directory per table."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, Feed


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read the raw trips for every feed."""
    return {feed: read_table(spark, data_dir, feed.table) for feed in FEEDS}


def split_into_loads(
    df: DataFrame, load_key: Column
) -> Iterator[tuple[str, DataFrame]]:
    """Split a backlog into its original loads, in ascending `load_key` order.

    `load_key` must be non-null, e.g. a batch number. Yields each key as a string, with its rows.
    """
    load_ids_df = df.select(load_key.alias("load")).distinct()
    key_type = load_ids_df.schema["load"].dataType
    for (load_id,) in load_ids_df.orderBy("load").selectExpr("string(load)").collect():
        yield load_id, df.filter(load_key == F.lit(load_id).cast(key_type))
