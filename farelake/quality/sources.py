"""Data quality checks for raw tables: freshness, duplicate keys and schema drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.macros import quoted
from farelake.functions.times import timestamp_ntz_literal
from farelake.operators.frames import union_with_tag
from farelake.quality.checks import ERROR, PASS
from farelake.tables.loads import get_load_time

MAX_SOURCE_AGE = timedelta(hours=6)


def check_freshness(
    sources: Mapping[str, DataFrame], now: datetime, max_age: timedelta = MAX_SOURCE_AGE
) -> DataFrame:
    """Return the age of each source's latest load as of `now`. Empty or stale sources fail."""
    latest_load_by_source = {
        name: df.select(get_load_time(df).alias("time")).agg(
            F.max("time").alias("last_loaded_at")
        )
        for name, df in sources.items()
    }
    latest_loads_df = union_with_tag(latest_load_by_source, "source_table")
    age_micros = F.timestamp_diff(
        "MICROSECOND", F.col("last_loaded_at"), timestamp_ntz_literal(now)
    )
    age_seconds = F.ceil(age_micros.cast("decimal(20,0)") / 1_000_000).cast("bigint")
    status = F.when(age_seconds <= max_age.total_seconds(), PASS).otherwise(ERROR)
    return latest_loads_df.withColumns(
        {"age_seconds": age_seconds, "check_status": status}
    )


def repeated_keys(
    df: DataFrame, keys: Sequence[str], file_column: str = "filename"
) -> DataFrame:
    """Return duplicate keys with their record and file counts, ignoring keys that contain nulls."""
    file_counts_df = df.dropna(subset=list(keys)).groupBy(*keys, file_column).count()
    return (
        file_counts_df.groupBy(*keys)
        .agg(F.sum("count").alias("n_records"), F.count(file_column).alias("n_files"))
        .filter("n_records > 1")
    )


def detect_schema_drift(df: DataFrame, declared_schema: Mapping[str, str]) -> DataFrame:
    """Return both types, the drift status and the null count for each column in either schema."""
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    declared_types = {
        name.lower(): data_type for name, data_type in declared_schema.items()
    }
    column_profiles = []
    for name in {**actual_types, **declared_types}:
        non_null_count = (
            F.count(quoted(name))
            if name in actual_types
            else F.lit(None).cast("bigint")
        )
        column_profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(actual_types.get(name)).cast("string").alias("actual_type"),
                F.lit(declared_types.get(name)).cast("string").alias("declared_type"),
                F.lit(
                    _classify_drift(actual_types.get(name), declared_types.get(name))
                ).alias("drift"),
                (F.count("*") - non_null_count).alias("null_rows"),
                non_null_count.alias("filled_rows"),
            )
        )
    return df.agg(F.array(*column_profiles).alias("lines")).select(F.inline("lines"))


def _classify_drift(actual_type: str | None, declared_type: str | None) -> str:
    if actual_type is None:
        return "missing"
    if declared_type is None:
        return "undeclared"
    return "ok" if actual_type == declared_type else "type_changed"
