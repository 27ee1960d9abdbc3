"""Incremental loading: append only the records at or after a persisted watermark."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.frames import union_by_name
from farelake.operators.joins import broadcast_if_small
from farelake.session import materialized, run_concurrently
from farelake.tables.loads import (
    LOAD_LAYOUT,
    LOAD_PARTITION,
    with_load_partition,
    read_load,
)
from farelake.tables.table import Table

STATE_SUFFIX = "_state"
LOAD_STATUSES = ("loaded", "old", "seen", "no_cursor")


@dataclass(frozen=True)
class IncrementalTable:
    """An append-only table with one watermark per `scope`, such as per feed.

    A watermark starts at `initial` and tracks the maximum `cursor` value loaded. Filtering with
    `>` would miss new records equal to the watermark, while `>=` would load duplicates. The
    `<name>_state` table therefore stores each current watermark with a hash of the `content` of
    every record loaded at that value. It grows with the number of scopes, not loads.

    Rows are written before state, and state is derived from the stored rows. If a load fails
    between the two writes, the next load detects this and recovers the missing state first.
    """

    table: Table
    scope: Sequence[str]
    cursor: str
    initial: Column
    content: Sequence[str]

    @property
    def state(self) -> Table:
        """The table of watermarks and content hashes, stored under the latest load ID it covers."""
        return self.table.beside(STATE_SUFFIX)

    def with_marks(self, df: DataFrame, col_name: str) -> DataFrame:
        """Add a column with the current watermark for each row's scope."""
        self._catch_up()
        if not self.state.exists():
            return df.withColumn(col_name, self.initial)
        watermarks = (
            self.state.read().groupBy(*self.scope).agg(F.max("mark").alias(col_name))
        )
        joined_df = df.join(broadcast_if_small(watermarks), list(self.scope), "left")
        return joined_df.withColumn(col_name, F.coalesce(col_name, self.initial))

    def append_new(
        self,
        records: DataFrame,
        load_id: str,
        to_rows: Callable[[DataFrame], DataFrame] = lambda records: records,
    ) -> DataFrame:
        """Append the new rows in `records` under a previously unused load ID.

        `records` needs only the scope and cursor columns. `to_rows` builds the rows to store and
        receives only records at or after their watermark, so older ones are never fully parsed.
        Returns the record count for each load status and the minimum cursor loaded, per scope.
        """
        if self.table.partitions({LOAD_PARTITION: load_id}):
            raise ValueError(f"{self.table.sql_name} already holds a load {load_id!r}")
        cursor = F.col(self.cursor)
        watermark = F.col("_mark")
        watermarked_df = self.with_marks(records, "_mark")
        new_df = self._unseen(
            to_rows(watermarked_df.filter(cursor >= watermark).select(*records.columns))
        )
        counts = watermarked_df.groupBy(*self.scope).agg(
            F.count_if(cursor >= watermark).alias("due_rows"),
            F.count_if(cursor < watermark).alias("old_rows"),
            F.count_if(cursor.isNull()).alias("no_cursor_rows"),
        )
        input_counts, _ = run_concurrently(
            self.table.spark,
            [
                lambda: materialized(counts),
                lambda: self.table.append(
                    with_load_partition(new_df, load_id), LOAD_LAYOUT
                ),
            ],
        )
        self._catch_up()

        loaded = read_load(self.table, load_id).groupBy(*self.scope)
        loaded = loaded.agg(
            F.count("*").alias("loaded_rows"), F.min(cursor).alias("first_loaded")
        )
        return (
            input_counts.join(loaded, list(self.scope), "left")
            .fillna(0, "loaded_rows")
            .withColumn("seen_rows", F.col("due_rows") - F.col("loaded_rows"))
            .select(
                *self.scope,
                *[f"{status}_rows" for status in LOAD_STATUSES],
                "first_loaded",
            )
        )

    def _unseen(self, df: DataFrame) -> DataFrame:
        """Filter out previously loaded rows. Only rows exactly at the watermark are hashed."""
        if not self.state.exists():
            return df
        seen_df = broadcast_if_small(self.state.read()).select(
            F.struct(*self.scope, F.col("mark").alias(self.cursor)).alias("_place"),
            F.col("fingerprint").alias("_seen"),
        )
        is_at_watermark = F.struct(*self.scope, self.cursor) == F.col("_place")
        # Use startswith: an equality would make the hash a join key, computed for every row.
        return df.join(
            seen_df,
            is_at_watermark & F.startswith("_seen", self._fingerprint()),
            "left_anti",
        )

    def _catch_up(self) -> None:
        """Update the state to cover the latest non-empty load, if it is behind."""
        for (load_id,) in self.table.last_written() - self.state.partitions():
            self._record_state(load_id)

    def _record_state(self, load_id: str) -> None:
        """Save each scope's maximum cursor value and the hashes of the rows with that value."""
        watermark = F.col(self.cursor).alias("mark")
        fingerprint = self._fingerprint()
        candidates = [
            read_load(self.table, load_id).select(*self.scope, watermark, fingerprint)
        ]
        if self.state.exists():
            candidates.append(self.state.read().drop(LOAD_PARTITION))
        rank = F.rank().over(Window.partitionBy(*self.scope).orderBy(F.desc("mark")))
        latest_df = (
            union_by_name(candidates)
            .withColumn("_rank", rank)
            .filter("_rank = 1")
            .drop("_rank")
        )
        self.state.replace(
            with_load_partition(latest_df.distinct(), load_id), LOAD_LAYOUT
        )

    def _fingerprint(self) -> Column:
        json_options = {
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        }
        return F.sha2(F.to_json(F.struct(*self.content), json_options), 256).alias(
            "fingerprint"
        )
