"""Physical table layout: partitioning, clustering and file sizing."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from farelake.functions.macros import sql_literal, quoted
from farelake.operators.frames import estimate_source_sizes

MAX_CLUSTER_COLUMNS = 4

_MIN_TASK_BYTES = 8 << 10
_MAX_TASK_BYTES = 64 << 20

Partition = tuple[str | None, ...]


class DerivedColumn(NamedTuple):
    """A column computed on every write. `formula` is SQL with a `{}` placeholder for `sources`."""

    name: str
    formula: str
    sources: tuple[str, ...]

    def value(self) -> Column:
        return F.expr(self.formula.format(", ".join(map(quoted, self.sources))))


@dataclass(frozen=True)
class Layout:
    """A table's partition columns (directories) and clustering columns (file sort order).

    `grouped_input` means the input is already grouped by partition, such as when each source
    file or load is its own partition, so the write needs no shuffle. `rows_per_file` caps the
    rows in a file; with 0, file size depends on task size. Columns in `derived`, such as the
    date of a timestamp, are computed on write and need not be supplied. `single_pass` skips
    the sampling pass that would spread a small unclustered write across all cores.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    grouped_input: bool = False
    rows_per_file: int = 0
    derived: tuple[DerivedColumn, ...] = ()
    single_pass: bool = False

    def __post_init__(self) -> None:
        if len(self.cluster_by) > MAX_CLUSTER_COLUMNS:
            raise ValueError(
                f"a table can be clustered by at most {MAX_CLUSTER_COLUMNS} columns, "
                f"not {len(self.cluster_by)}"
            )

    @classmethod
    def from_json(cls, text: str) -> Layout:
        """Deserialize a layout from the output of `to_json`."""
        values = json.loads(text)
        values["derived"] = [
            DerivedColumn(n, f, tuple(s)) for n, f, s in values.get("derived", ())
        ]
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in values.items()}
        )

    def to_json(self) -> str:
        """Serialize the layout to JSON for storage in the table properties."""
        return json.dumps(asdict(self))

    def renamed(self, column_mapping: Mapping[str, str]) -> Layout:
        """Return a copy of the layout with columns renamed according to `column_mapping`."""

        def rename(*names: str) -> tuple[str, ...]:
            return tuple(column_mapping.get(name, name) for name in names)

        return replace(
            self,
            partition_by=rename(*self.partition_by),
            cluster_by=rename(*self.cluster_by),
            derived=tuple(
                DerivedColumn(*rename(n), f, rename(*s)) for n, f, s in self.derived
            ),
        )

    def completed(self, df: DataFrame) -> DataFrame:
        """Add the derived columns to `df`."""
        return (
            df.withColumns({d.name: d.value() for d in self.derived})
            if self.derived
            else df
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to write few files per partition while avoiding skewed tasks.

        Range partitioning balances row counts but requires a sampling pass. When that would be
        expensive and no sort is needed, adaptive execution splits skewed partitions by size.
        """
        if not self.cluster_by and (self.grouped_input or not self.partition_by):
            return df
        num_tasks = None if self.single_pass else _get_small_input_task_count(df)
        if self.cluster_by or num_tasks:
            return _range_partition_and_sort(
                df, [*self.partition_by, *self.cluster_by], num_tasks
            )
        return df.hint("rebalance", *self.partition_by)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct table partitions in `df`, with values as strings."""
        partition_columns = [
            F.col(quoted(name)).cast("string") for name in self.partition_by
        ]
        partition_rows = (
            self.completed(df).select(*partition_columns).distinct().collect()
        )
        return {tuple(value or None for value in row) for row in partition_rows}

    def selection(self, partitions: Iterable[Partition]) -> str:
        """Build a SQL predicate that prunes a scan to `partitions` and never evaluates to null."""
        values_by_prefix = defaultdict(list)
        for *prefix, last_value in partitions:
            values_by_prefix[tuple(prefix)].append(last_value)

        def build_in_predicate(name: str, values: list[str | None]) -> str:
            literals = ", ".join(
                sql_literal(value) for value in values if value is not None
            )
            conditions = (
                [f"{name} IS NOT NULL AND {name} IN ({literals})"] if literals else []
            )
            return (
                f"({' OR '.join(conditions + [f'{name} IS NULL'] * (None in values))})"
            )

        names = list(map(quoted, self.partition_by))
        predicates = [
            " AND ".join(
                map(build_in_predicate, names, [*([value] for value in prefix), values])
            )
            for prefix, values in values_by_prefix.items()
        ]
        return " OR ".join(predicates) or "false"

    def selects(self, partitions: Iterable[Partition]) -> Column:
        """Return the `selection` predicate as a Column."""
        return F.expr(self.selection(partitions))


DEFAULT_LAYOUT = Layout()


def _get_small_input_task_count(df: DataFrame) -> int | None:
    """Return up to one task per core if `df` has one source that fits in one wave, else None.

    Adaptive execution sizes tasks by bytes. It would assign a single task all of a small
    table's many partitions, or an entire skewed partition that compresses well.
    """
    source_sizes = estimate_source_sizes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(source_sizes) != 1 or source_sizes[0] > num_cores * _MAX_TASK_BYTES:
        return None
    return min(num_cores, source_sizes[0] // _MIN_TASK_BYTES + 1)


def _range_partition_and_sort(
    df: DataFrame, keys: list[str], num_tasks: int | None
) -> DataFrame:
    """Range-partition and sort `df` by `keys`, with ranges overlapping only at their boundaries.

    The keys are salted with a hash of the row and its input partition id, so a range boundary
    can split a hot key or even a run of duplicate rows. The salt does not depend on row order
    within a task, so a retried task sends each row to the same range.
    """
    hashable_columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    salted_df = df.withColumn(
        "_spread", F.hash(F.spark_partition_id(), *hashable_columns)
    )
    partitioned_df = salted_df.repartitionByRange(
        *([num_tasks] if num_tasks else []), *keys, "_spread"
    )
    return partitioned_df.drop("_spread").sortWithinPartitions(*keys)
