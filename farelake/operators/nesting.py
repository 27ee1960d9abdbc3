"""Collect rows into arrays of structs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Group by `keys` and collect the remaining columns into the struct array `output_col`.

    Arrays are sorted ascending with nulls last. Each is built by one task and must fit in a row,
    so choose keys that keep groups small.
    """
    fields = [column for column in df.columns if column not in keys]
    # sort_array puts nulls first, so precede each field with an is-null flag to sort them last.
    sort_fields = [
        expr for f in fields for expr in (F.isnull(f).alias(f"_no_{f}"), F.col(f))
    ]
    sorted_items = F.sort_array(F.collect_list(F.struct(*sort_fields)))
    items = F.arrays_zip(*[F.col("_items")[f].alias(f) for f in fields])
    return (
        df.groupBy(*keys)
        .agg(sorted_items.alias("_items"))
        .select(*keys, items.alias(output_col))
    )
