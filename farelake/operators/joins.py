"""Joins between fact and lookup tables.

A lookup is broadcast only after its size has been checked. Larger lookups use a shuffle join,
where adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.frames import estimate_source_sizes

MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup if its sources total at most `max_bytes`.

    The source size is an upper bound as long as the lookup only filters or aggregates. The hint
    also works on clusters where automatic broadcast joins are disabled.
    """
    return (
        F.broadcast(lookup)
        if sum(estimate_source_sizes(lookup)) <= max_bytes
        else lookup
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    role: str,
    *,
    on: str,
    key: str,
    how: str = "inner",
) -> DataFrame:
    """Look up column `on` in a dimension and add its attributes as `<role>_<attribute>`.

    The prefix supports role-playing dimensions, such as the pickup and dropoff zones.
    """
    attributes = [
        F.col(name).alias(f"{role}_{name}") for name in dimension.columns if name != key
    ]
    lookup = dimension.select(F.col(key).alias("_role_key"), *attributes)
    joined = facts.join(
        broadcast_if_small(lookup), F.col(on) == F.col("_role_key"), how
    )
    return joined.drop("_role_key")


def flag_orphans(
    df: DataFrame, foreign_key: str, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true where `foreign_key` is non-null and not found in `parent`."""
    parent_keys = broadcast_if_small(
        parent.select(F.col(key).alias("_parent_key")).distinct()
    )
    is_orphan = F.col(foreign_key).isNotNull() & F.col("_parent_key").isNull()
    joined = df.join(parent_keys, F.col(foreign_key) == F.col("_parent_key"), "left")
    return joined.withColumn(flag_col, is_orphan).drop("_parent_key")


def filter_any_not_in(
    df: DataFrame, columns: Sequence[str], lookup: DataFrame, key: str
) -> DataFrame:
    """Return the rows where `column NOT IN (SELECT key FROM lookup)` is true for any column.

    Spark plans an OR of such predicates as nested loop joins. This gives the same result with
    hash joins, including SQL's two edge cases: every row passes if the lookup is empty, and
    none pass if it contains a null.
    """
    total_count, non_null_count = lookup.agg(F.count("*"), F.count(key)).first()
    if total_count == 0:
        return df
    if non_null_count < total_count:
        return df.filter(F.lit(False))
    flag_cols = [f"_unlisted_{column}" for column in columns]
    for column, flag_col in zip(columns, flag_cols, strict=True):
        df = flag_orphans(df, column, lookup, key, flag_col)
    return df.filter(reduce(or_, map(F.col, flag_cols))).drop(*flag_cols)


def with_child_aggregates(
    parents: DataFrame,
    children: DataFrame,
    *,
    key: str,
    on: str,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates of each parent's child rows, or nulls for parents with no children.

    The children are pre-aggregated, so the join sees one row per parent.
    """
    child_aggregates = children.groupBy(F.col(on).alias(key)).agg(
        *[expr.alias(name) for name, expr in totals.items()]
    )
    return parents.join(child_aggregates, key, "left")
