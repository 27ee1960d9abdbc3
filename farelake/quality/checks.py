"""Declarative data quality checks. Each exposes its failing rows; `run_checks` counts them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.frames import union_by_name, semi_join
from farelake.operators.joins import flag_orphans
from farelake.session import literal_frame

PASS, WARN, ERROR = "pass", "warn", "error"
MODEL_ROWS = "model_rows"

Models = Mapping[str, DataFrame]

_RESULT_SCHEMA = (
    "model string, check_name string, column_name string, severity string, failures bigint, "
    f"{MODEL_ROWS} bigint"
)


class ChecksFailed(RuntimeError):
    """Raised when at least one check with severity 'error' fails."""


@dataclass(frozen=True)
class Check(ABC):
    """A rule for one model column. Failures are reported at severity 'warn' and fatal at 'error'."""

    model: str
    column: str
    severity: str = ERROR
    name: ClassVar[str]

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"severity must be {WARN!r} or {ERROR!r}, not {self.severity!r}"
            )

    @abstractmethod
    def failing_rows(self, models: Models) -> DataFrame:
        """Return the rows of the model that fail the check."""


@dataclass(frozen=True)
class Unique(Check):
    """Check that non-null values are unique."""

    name = "unique"

    def repeated_values(self, models: Models) -> DataFrame:
        """Return each duplicated value with its row count as `n_records`."""
        record_count = F.count(self.column).alias("n_records")
        return (
            models[self.model]
            .groupBy(self.column)
            .agg(record_count)
            .filter("n_records > 1")
        )

    def failing_rows(self, models: Models) -> DataFrame:
        return semi_join(
            models[self.model], self.repeated_values(models), [self.column]
        )


@dataclass(frozen=True)
class RowCheck(Check):
    """A check evaluated independently for each row, so multiple checks can share a scan."""

    @abstractmethod
    def flag(self, df: DataFrame, models: Models, flag_column: str) -> DataFrame:
        """Add a boolean `flag_column` to `df` that is true for failing rows."""

    def failing_rows(self, models: Models) -> DataFrame:
        return (
            self.flag(models[self.model], models, "_fails")
            .filter("_fails")
            .drop("_fails")
        )


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"

    def flag(self, df: DataFrame, models: Models, flag_column: str) -> DataFrame:
        return df.withColumn(flag_column, F.col(self.column).isNull())


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that every non-null value is one of `values`."""

    _: KW_ONLY
    values: tuple
    name = "accepted_values"

    def flag(self, df: DataFrame, models: Models, flag_column: str) -> DataFrame:
        value = F.col(self.column)
        return df.withColumn(
            flag_column, value.isNotNull() & ~value.isin(list(self.values))
        )


@dataclass(frozen=True)
class Relationship(RowCheck):
    """Check referential integrity: every non-null value must match a `key` in the `parent` model."""

    _: KW_ONLY
    parent: str
    key: str
    name = "relationships"

    def flag(self, df: DataFrame, models: Models, flag_column: str) -> DataFrame:
        return flag_orphans(df, self.column, models[self.parent], self.key, flag_column)


def run_checks(
    models: Models, checks: Sequence[Check], *, count_rows: bool = False
) -> DataFrame:
    """Return one row per check with its failing row count and status.

    All row-level checks on a model share a single scan. With `count_rows`, that scan also reports
    the model's row count as `model_rows`, which is null for other check types.
    """
    spark = next(iter(models.values())).sparkSession
    result_dfs = [literal_frame(spark, [], _RESULT_SCHEMA)]
    row_checks_by_model = defaultdict(list)
    for check in checks:
        if isinstance(check, RowCheck):
            row_checks_by_model[check.model].append(check)
        elif isinstance(check, Unique):
            duplicate_count = F.coalesce(F.sum("n_records"), F.lit(0))
            result_dfs.append(
                _aggregate_results(
                    check.repeated_values(models), [(check, duplicate_count)]
                )
            )
        else:
            result_dfs.append(
                _aggregate_results(check.failing_rows(models), [(check, F.count("*"))])
            )
    for model_checks in row_checks_by_model.values():
        flagged_df, flag_columns = _add_failure_flags(models, model_checks)
        failure_counts = list(
            zip(model_checks, map(F.count_if, flag_columns), strict=True)
        )
        result_dfs.append(
            _aggregate_results(
                flagged_df, failure_counts, F.count("*").alias(MODEL_ROWS)
            )
        )

    status = F.when(F.col("failures") == 0, PASS).otherwise(F.col("severity"))
    report_df = union_by_name(result_dfs).withColumn("check_status", status)
    return report_df if count_rows else report_df.drop(MODEL_ROWS)


def list_failures(
    models: Models, checks: Sequence[RowCheck], keys: Sequence[str]
) -> DataFrame:
    """Return one row per failing row and check, from a single scan of the model `checks` share.

    Each result contains the `column_name`, the row's `keys` and the invalid `value`.
    """
    flagged_df, flag_columns = _add_failure_flags(models, checks)
    result_structs = [
        F.struct(
            F.col(flag_column).alias("_fails"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("value"),
        )
        for check, flag_column in zip(checks, flag_columns, strict=True)
    ]
    return (
        flagged_df.filter(" OR ".join(flag_columns))
        .select(*keys, F.inline(F.array(*result_structs)))
        .filter("_fails")
        .select("column_name", *keys, "value")
    )


def raise_on_errors(results_df: DataFrame) -> None:
    """Raise `ChecksFailed` if any row of a check report has the status 'error'."""
    failed_checks = results_df.filter(F.col("check_status") == ERROR).collect()
    if failed_checks:
        raise ChecksFailed("; ".join(str(row.asDict()) for row in failed_checks))


def _add_failure_flags(
    models: Models, checks: Sequence[RowCheck]
) -> tuple[DataFrame, list[str]]:
    df = models[checks[0].model]
    flag_columns = [f"_fails_{index}" for index in range(len(checks))]
    for check, flag_column in zip(checks, flag_columns, strict=True):
        df = check.flag(df, models, flag_column)
    return df, flag_columns


def _aggregate_results(
    df: DataFrame, failure_counts: Sequence[tuple[Check, Column]], *extra_aggs: Column
) -> DataFrame:
    result_structs = [
        F.struct(
            F.lit(check.model).alias("model"),
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.severity).alias("severity"),
            failure_count.alias("failures"),
        )
        for check, failure_count in failure_counts
    ]
    totals_df = df.agg(F.array(*result_structs).alias("lines"), *extra_aggs)
    return totals_df.select(F.inline("lines"), *totals_df.columns[1:])
