"""Rank and number rows without shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.session import materialized


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions for `columns`, with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def descending(*columns: str) -> list[Column]:
    """Return descending sort expressions for `columns`, with nulls last."""
    return [F.desc_nulls_last(column) for column in columns]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given order.

    Spark optimizes `row_number() = 1` into a window group limit that also runs before the
    shuffle, so each input partition emits one row per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def top_k(rows: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows with a leading `rank_no` column. Only those rows are ranked."""
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(rank.alias("rank_no"), "*")


def number_rows(
    rows: DataFrame, name: str, *, order: Sequence[Column], groups: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive row numbers from 1 within each group, regardless of data distribution.

    The blocks are balanced range partitions that Spark derives by sampling. They are materialized
    before being counted, because resampling would change the partition boundaries.
    """
    partitioned = rows.repartitionByRange(*groups, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    numbered = number_in_blocks(
        materialized(partitioned),
        name,
        blocks=[F.col("_range")],
        order=order,
        groups=groups,
    )
    return numbered.drop("_range")


def number_in_blocks(
    rows: DataFrame,
    name: str,
    *,
    blocks: Sequence[Column],
    order: Sequence[Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers from 1 within each group, using per-block offsets.

    `blocks` must split each group into contiguous ranges of moderate size. Blocks are sorted
    ascending with nulls last, and `order` sorts the rows within a block. Each block is numbered
    independently and offset by the row count of the preceding blocks, so the group-wide window
    only processes one count per block, however large the group is.
    """
    block_cols = [f"_block_{index}" for index in range(len(blocks))]
    with_blocks = rows.withColumns(dict(zip(block_cols, blocks, strict=True)))
    with_blocks = with_blocks.withColumn("_block", F.struct(*groups, *block_cols)).drop(
        *block_cols
    )

    cumulative_window = (
        Window.partitionBy(*[f"_block.{group}" for group in groups])
        .orderBy(*ascending(*[f"_block.{block}" for block in block_cols]))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = (
        with_blocks.groupBy("_block")
        .count()
        .select(
            "_block",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_offset"),
        )
    )
    block_row_number = F.row_number().over(Window.partitionBy("_block").orderBy(*order))
    return (
        with_blocks.withColumn(name, block_row_number)
        .join(offsets, "_block")
        .select(*rows.columns, (F.col("_offset") + F.col(name)).alias(name))
    )
