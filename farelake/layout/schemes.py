"""Time-unit and integer-range partitioning, with a limit on the number of partitions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.session import materialized, run_concurrently
from farelake.tables.layout import Layout
from farelake.tables.warehouse import Warehouse

# Beyond this many partitions, listing and opening them costs more than pruning saves.
MAX_PARTITIONS = 4_000

OUTSIDE_RANGE = "outside"
PARTITION_ID_LAYOUT = Layout(partition_by=("partition_id",))


def range_partition_id(column: str, start: int, end: int, step: int) -> Column:
    """Return the lower bound of a value's `step`-wide bucket in [start, end), as a string.

    Out-of-range values map to 'outside', and nulls stay null.
    """
    value = F.col(column)
    lower_bound = value - F.pmod(value - start, F.lit(step))
    return F.when(value.between(start, end - 1), lower_bound.cast("string")).when(
        value.isNotNull(), OUTSIDE_RANGE
    )


def write_partitioned_by_schemes(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    schemes: Mapping[str, Column],
    max_partitions: int = MAX_PARTITIONS,
) -> DataFrame:
    """Write `df` to `<name>_by_<scheme>` for each scheme that stays within `max_partitions`.

    A scheme is a string-typed expression for a row's partition ID, such as `period_id` or
    `range_partition_id`. Partitions are counted for all schemes in one scan before any write.
    Returns each scheme's partitions with their `total_rows` and whether the scheme was `written`.
    """
    partition_ids = df.select(*[expr.alias(scheme) for scheme, expr in schemes.items()])
    row_counts = materialized(
        partition_ids.unpivot([], None, "scheme", "partition_id")
        .groupBy("scheme", "partition_id")
        .agg(F.count("*").alias("total_rows"))
    )
    partition_counts = dict(row_counts.groupBy("scheme").count().collect())
    valid_schemes = [
        scheme
        for scheme in schemes
        if partition_counts.get(scheme, 0) <= max_partitions
    ]

    def write_table(scheme: str) -> None:
        table = warehouse.table(f"{name}_by_{scheme}")
        table.replace(
            df.withColumn("partition_id", schemes[scheme]), PARTITION_ID_LAYOUT
        )

    run_concurrently(
        warehouse.spark, [partial(write_table, scheme) for scheme in valid_schemes]
    )
    return row_counts.withColumn("written", F.col("scheme").isin(valid_schemes))
