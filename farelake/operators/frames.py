"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, adding a leading `tag_col` column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, evaluating it only once per row.

    The optimizer inlines a plain projection into every filter that references it. It does not
    inline through a generator, so the expression is wrapped in a one-element array and exploded.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def estimate_source_sizes(df: DataFrame) -> list[int]:
    """Estimate the size in bytes of each source table or literal, without running a job.

    Sources of unknown size get a very large estimate.
    """
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    ]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive work if `df` would use at most half of them."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose join key has a match in `other`."""
    return df.join(other.select(*keys), list(keys), "left_semi").select(*df.columns)


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose join key has no match in `other`."""
    return df.join(other.select(*keys), list(keys), "left_anti").select(*df.columns)
