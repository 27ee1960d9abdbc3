"""Tables whose writes are atomic, even if the job fails partway through.

Each table is a view over a backing table `<name>___v<n>`, which has one partition per write.
A write stages its rows once, in their final layout, in a partition that the view filters out.
A single `ALTER VIEW` then commits the new rows and hides those they replace, and only then are
the replaced rows dropped. Every step is a Spark SQL command. Concurrent writers are unsupported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farelake.functions.macros import quoted
from farelake.tables.files import FileTable, CatalogObject
from farelake.tables.layout import DEFAULT_LAYOUT, Layout, Partition

WRITE_NO = "write___no"
STORE_NAME_PATTERN = re.compile(r".*___v[0-9]+")

_VIEW_PATTERN = re.compile(
    rf"___v([0-9]+)` WHERE ({WRITE_NO} <= ([0-9]+).*)", re.DOTALL
)

PartitionHook = Callable[[set[Partition]], None]


class _Snapshot(NamedTuple):
    """A backing table and its visibility filter. Version 0 is a plain table created elsewhere."""

    store: FileTable
    version: int
    write_no: int = 0
    condition: str = "true"


@dataclass(frozen=True)
class Table(CatalogObject):
    """A table that is queried by name like any other and written atomically through this class.

    An existing plain table can be read as is; the first write migrates it to a backing table.
    A write calls `on_written` with the partitions it wrote and commits only if the hook succeeds.
    """

    def read(self) -> DataFrame:
        """Read the current snapshot. Partition columns come last."""
        snapshot = self._shown()
        return snapshot.store.read().filter(snapshot.condition).drop(WRITE_NO)

    def refresh(self) -> Table:
        """Invalidate this session's cache of the table to pick up writes from other sessions."""
        self.spark.catalog.refreshTable(self._shown().store.sql_name)
        return self

    def layout(self) -> Layout:
        """Return the layout saved at creation, or just the partitioning if created elsewhere."""
        return self._shown().store.layout()

    def partitions(
        self, partition_spec: Mapping[str, object] | None = None
    ) -> set[Partition]:
        """Return the partitions matching `partition_spec`, as strings, without scanning data."""
        return set(self.writes_by_partition(partition_spec))

    def writes_by_partition(
        self, partition_spec: Mapping[str, object] | None = None
    ) -> dict[Partition, set[int]]:
        """Map each partition to the numbers of the committed writes that have rows in it."""
        if not (snapshot := self._settled()):
            return {}
        writes: dict[Partition, set[int]] = {}
        for values in snapshot.store.partitions(partition_spec):
            write_no, *partition = values if snapshot.version else (0, *values)
            if int(write_no) <= snapshot.write_no:
                writes.setdefault(tuple(partition), set()).add(int(write_no))
        return writes

    def last_written(self) -> set[Partition]:
        """Return the partitions that received rows in the latest write."""
        snapshot = self._settled()
        return (
            _get_written_partitions(snapshot)
            if snapshot and snapshot.version
            else set()
        )

    def create(self, schema: StructType, layout: Layout = DEFAULT_LAYOUT) -> None:
        """Create an empty table if it does not exist."""
        if not self._settled():
            null_exprs = [
                f"CAST(NULL AS {c.dataType.simpleString()}) {quoted(c.name)}"
                for c in schema
            ]
            self._publish(
                self._new_store(self.spark.range(0).selectExpr(*null_exprs), layout, 1)
            )

    def replace(
        self,
        df: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        *,
        on_written: PartitionHook | None = None,
    ) -> DataFrame:
        """Create or replace the table and return its contents. `df` may read from the old table."""
        previous = self._settled()
        staged = self._new_store(df, layout, previous.version + 1 if previous else 1)
        staged.store.insert(df, layout, {WRITE_NO: staged.write_no})
        if on_written:
            on_written(_get_written_partitions(staged))
        if previous and not previous.version:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} RENAME TO {self._store(0).sql_name}"
            )
        self._publish(staged)
        if previous:
            # Also drop the version before `previous`, left over if an earlier job failed here.
            for version in range(max(previous.version - 1, 0), staged.version):
                self._store(version).drop()
        return staged.store.read().filter(staged.condition).drop(WRITE_NO)

    def append(self, df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> None:
        """Append by column name, creating the table with `layout` or adding columns as needed."""
        self._change(df, layout, lambda get_written: ())

    def exchange(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        layout: Layout = DEFAULT_LAYOUT,
        *,
        on_written: PartitionHook | None = None,
    ) -> None:
        """Atomically drop `partitions` and append `df`, which may read from them."""
        self._change(df, layout, lambda get_written: partitions, on_written=on_written)

    def rewrite(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        """Overwrite `partitions` with `df`, leaving other partitions untouched."""

        def validate_partitions(
            get_written: Callable[[], set[Partition]],
        ) -> Collection[Partition]:
            if unexpected := get_written() - set(partitions):
                raise ValueError(
                    f"some rows lie outside the partitions to rewrite: {unexpected}"
                )
            return partitions

        if partitions:
            self._change(df, DEFAULT_LAYOUT, validate_partitions)

    def replace_where(
        self,
        df: DataFrame,
        layout: Layout,
        values: Collection[str | None],
        *,
        on_written: PartitionHook | None = None,
    ) -> None:
        """Replace all rows whose first partition column is in `values` with `df`."""
        column = layout.partition_by[0]
        if self.exists() and self.layout().partition_by[:1] != (column,):
            raise ValueError(f"{self.sql_name} is not partitioned by {column} first")
        existing_partitions = self.partitions(
            {column: next(iter(values))} if len(values) == 1 else None
        )
        replaced_partitions = [
            partition for partition in existing_partitions if partition[0] in values
        ]
        self.exchange(df, replaced_partitions, layout, on_written=on_written)

    def truncate(self) -> None:
        """Delete all rows, preserving the schema."""
        self.replace(self.read().limit(0), self.layout())

    def recover(self) -> Table:
        """Recover from an interrupted write. Every write does this first."""
        self._settled()
        return self

    def _change(
        self,
        df: DataFrame,
        layout: Layout,
        get_replaced: Callable[[Callable[[], set[Partition]]], Collection[Partition]],
        on_written: PartitionHook | None = None,
    ) -> None:
        """Stage `df`, then commit it in place of the partitions returned by `get_replaced`."""
        if not (previous := self._settled()):
            self.replace(df, layout, on_written=on_written)
            return
        layout = previous.store.layout()
        if not previous.version:
            is_replaced = layout.selects(get_replaced(lambda: layout.partitions_of(df)))
            combined_df = self.read().filter(~is_replaced).unionByName(df, True)
            self.replace(combined_df, layout, on_written=on_written)
            return
        staged = _include_all_writes(previous._replace(write_no=previous.write_no + 1))
        staged.store.drop_partitions(
            staged.store.partitions({WRITE_NO: staged.write_no})
        )
        staged.store.insert(df, layout, {WRITE_NO: staged.write_no})
        if on_written:
            on_written(_get_written_partitions(staged))
        if not (
            partitions := set(get_replaced(lambda: _get_written_partitions(staged)))
        ):
            self._publish(staged)
            return
        replaced_predicate = (
            f"{WRITE_NO} < {staged.write_no} AND ({layout.selection(partitions)})"
        )
        self._publish(
            staged._replace(
                condition=f"{staged.condition} AND NOT ({replaced_predicate})"
            )
        )
        older_partitions = (
            p for p in staged.store.partitions() if int(p[0]) < staged.write_no
        )
        self._drop_hidden(staged, [p for p in older_partitions if p[1:] in partitions])

    def _settled(self) -> _Snapshot | None:
        """Finish any interrupted commit or cleanup and return the current snapshot, if any."""
        if not self.exists():
            if not self._store(0).exists():
                return None
            self._publish(_include_all_writes(_Snapshot(self._store(1), 1)))
        snapshot = self._shown()
        if snapshot.version and snapshot != _include_all_writes(snapshot):
            store_layout = Layout((WRITE_NO, *snapshot.store.layout().partition_by))
            hidden_df = snapshot.store.read().filter(f"NOT ({snapshot.condition})")
            self._drop_hidden(snapshot, store_layout.partitions_of(hidden_df))
            return _include_all_writes(snapshot)
        return snapshot

    def _shown(self) -> _Snapshot:
        if match := _VIEW_PATTERN.search(self.describe().get("view_text", "")):
            return _Snapshot(
                self._store(int(match[1])), int(match[1]), int(match[3]), match[2]
            )
        return _Snapshot(FileTable(self.spark, self.namespace, self.name), 0)

    def _store(self, version: int) -> FileTable:
        return FileTable(
            self.spark, self.namespace, f"{self.name}___v{version}", self.file_format
        )

    def _new_store(self, df: DataFrame, layout: Layout, version: int) -> _Snapshot:
        store = self._store(version)
        store.drop()
        store.create(layout.completed(df).schema, layout, outer=WRITE_NO)
        return _include_all_writes(_Snapshot(store, version))

    def _publish(self, snapshot: _Snapshot) -> None:
        self.spark.sql(
            f"{'ALTER' if self.exists() else 'CREATE'} VIEW {self.sql_name} AS "
            f"SELECT * EXCEPT ({WRITE_NO}) FROM {snapshot.store.sql_name} WHERE {snapshot.condition}"
        )

    def _drop_hidden(
        self, snapshot: _Snapshot, partitions: Collection[Partition]
    ) -> None:
        snapshot.store.drop_partitions(partitions)
        self._publish(_include_all_writes(snapshot))


def _include_all_writes(snapshot: _Snapshot) -> _Snapshot:
    return snapshot._replace(condition=f"{WRITE_NO} <= {snapshot.write_no}")


def _get_written_partitions(snapshot: _Snapshot) -> set[Partition]:
    return {
        values[1:]
        for values in snapshot.store.partitions({WRITE_NO: snapshot.write_no})
    }
