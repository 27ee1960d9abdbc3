"""Recommend partitioning, clustering or neither for a table's candidate layout keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.layout.schemes import MAX_PARTITIONS

# Below this size, a table does not benefit from partitioning or clustering, and a partition is
# too small to justify its own directory.
MIN_BYTES_FOR_LAYOUT = 1 << 30


def advise_layout(
    df: DataFrame,
    candidates: Mapping[str, Column],
    row_bytes: int,
    growth_factors: Sequence[int] = (1,),
) -> DataFrame:
    """Profile all candidate keys in one scan and recommend a layout per key and growth factor.

    A growth factor multiplies the table size while the distinct key values stay the same.
    """
    keys_df = df.select(
        *[key.cast("string").alias(name) for name, key in candidates.items()]
    )
    profiles = (
        keys_df.unpivot([], None, "candidate", "value")
        .groupBy("candidate", "value")
        .count()
        .groupBy("candidate")
        .agg(
            F.count("*").alias("partition_count"),
            F.max("count").alias("largest"),
            F.sum("count").alias("rows"),
        )
    )
    estimates = profiles.withColumn(
        "growth", F.explode(F.lit(list(growth_factors)))
    ).selectExpr(
        "candidate",
        "growth",
        "partition_count",
        "largest * growth AS largest_rows",
        f"rows * {row_bytes} * growth AS table_bytes",
        "table_bytes DIV partition_count AS mean_bytes",
    )
    exceeds_partition_limit = F.col("partition_count") > MAX_PARTITIONS
    advice = (
        F.when(F.col("table_bytes") < MIN_BYTES_FOR_LAYOUT, "neither")
        .when(
            exceeds_partition_limit | (F.col("mean_bytes") < MIN_BYTES_FOR_LAYOUT),
            "cluster",
        )
        .otherwise("partition")
    )
    return estimates.withColumn("advice", advice)
