"""Key-based writes: upserts and inserts that enforce a primary key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.frames import (
    estimate_source_sizes,
    union_by_name,
    semi_join,
    anti_join,
)
from farelake.operators.joins import broadcast_if_small
from farelake.operators.ranking import first_per_key
from farelake.session import materialized, run_concurrently, scratch_scope
from farelake.tables.layout import DEFAULT_LAYOUT, DerivedColumn, Layout
from farelake.tables.loads import (
    KEY_BUCKETS,
    LOAD_PARTITION,
    with_load_partition,
    write_rejects,
)
from farelake.tables.table import Table

EARLIER_LOADS = "earlier"
KEY_BUCKET = "key___bucket"

# Keys take roughly ten times their on-disk size in a hash table.
MAX_KEY_BYTES = 8 << 20


def upsert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] = (),
    *,
    layout: Layout = DEFAULT_LAYOUT,
    batch_wins: bool = True,
) -> None:
    """Replace existing rows that share a key with `batch`, and insert the rest.

    Keys must not be null. Rows are deduplicated by key, keeping the first in `order`. If
    `batch_wins` is false, existing rows are ranked too, so a late update cannot overwrite a newer
    one. Only partitions that gain or lose a row are rewritten, including any that a key moves
    out of, and only existing rows that match the batch are ranked. The operation is idempotent.
    `layout` applies only when creating the table.
    """
    batch_first = F.desc("_in_batch")
    sort_order = [batch_first, *order] if batch_wins else [*order, batch_first]
    if not table.recover().exists():
        deduplicated_df = first_per_key(
            batch.withColumn("_in_batch", F.lit(True)), keys, sort_order
        )
        table.replace(deduplicated_df.drop("_in_batch"), layout)
        return

    layout, target_df = table.layout(), table.read()
    with scratch_scope():
        source_df = layout.completed(batch).withColumn("_in_batch", F.lit(True))
        source_df = materialized(first_per_key(source_df, keys, sort_order))
        lookup_df = broadcast_if_small(source_df)

        def merge_into(df: DataFrame) -> DataFrame:
            upserts = source_df
            if not batch_wins:
                matched_df = semi_join(df, lookup_df, keys).withColumn(
                    "_in_batch", F.lit(False)
                )
                upserts = first_per_key(
                    union_by_name([source_df, matched_df]), keys, sort_order
                )
            return union_by_name(
                [anti_join(df, lookup_df, keys), upserts.drop("_in_batch")]
            )

        if not layout.partition_by:
            table.replace(merge_into(target_df), layout)
            return
        affected_dfs = [source_df]
        if not set(layout.partition_by) <= set(keys):
            affected_dfs.append(semi_join(target_df, lookup_df, keys))
        affected_partitions = layout.partitions_of(union_by_name(affected_dfs))
        table.exchange(
            merge_into(target_df.filter(layout.selects(affected_partitions))),
            affected_partitions,
        )


def merge_batch(
    table: Table,
    batch: DataFrame,
    load_id: str,
    keys: Sequence[str],
    order: Sequence[Column] = (),
    *,
    layout: Layout = DEFAULT_LAYOUT,
    batch_wins: bool = True,
) -> None:
    """Upsert one load, writing rows with a null in any key column to the reject table."""
    has_key = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    valid_df = batch.filter(has_key)
    run_concurrently(
        table.spark,
        [
            lambda: upsert(
                table, valid_df, keys, order, layout=layout, batch_wins=batch_wins
            ),
            lambda: write_rejects(table, batch.filter(~has_key), load_id),
        ],
    )


def replace_groups(
    table: Table,
    batch: DataFrame,
    groups: DataFrame,
    load_id: str,
    num_buckets: int = KEY_BUCKETS,
) -> None:
    """Replace all existing rows of the given groups with `batch` in a single operation.

    `groups` holds the key columns; listed groups with no new rows are deleted. The table is
    partitioned by load and by a hash bucket of the key; `num_buckets` applies to a new table.
    Keys are scanned only in the groups' buckets, and only partitions containing one of the groups
    are rewritten. Their remaining rows are compacted to limit the file count. For a large load,
    `groups` is first filtered to those already stored, which usually avoids shuffling full rows.
    """
    keys = groups.columns
    groups = broadcast_if_small(groups)
    layout = table.layout() if table.recover().exists() else None

    def build_replacement(
        replaced_groups: DataFrame, *target_dfs: DataFrame
    ) -> DataFrame:
        retained_dfs = [
            with_load_partition(anti_join(df, replaced_groups, keys), EARLIER_LOADS)
            for df in target_dfs
        ]
        return union_by_name([*retained_dfs, with_load_partition(batch, load_id)])

    if not layout or KEY_BUCKET not in layout.partition_by:
        bucket = DerivedColumn(
            KEY_BUCKET, f"pmod(hash({{}}), {num_buckets})", tuple(keys)
        )
        bucketed_layout = Layout((LOAD_PARTITION, KEY_BUCKET), derived=(bucket,))
        table.replace(
            (
                build_replacement(groups, table.read())
                if layout
                else build_replacement(groups)
            ),
            bucketed_layout,
        )
        return
    bucket_ids = [
        bucket
        for _, bucket in layout.partitions_of(with_load_partition(groups, load_id))
    ]
    candidate_df = table.read().filter(F.col(KEY_BUCKET).isin(bucket_ids))
    with scratch_scope():
        matched_df = semi_join(candidate_df, groups, keys)
        if sum(estimate_source_sizes(groups)) > MAX_KEY_BYTES:
            matched_df = materialized(
                matched_df.select(*keys, LOAD_PARTITION).distinct()
            )
            groups = broadcast_if_small(matched_df, MAX_KEY_BYTES)
        affected_partitions = layout.partitions_of(matched_df)
        table.exchange(
            build_replacement(
                groups, candidate_df.filter(layout.selects(affected_partitions))
            ),
            affected_partitions,
        )


class InsertResult(NamedTuple):
    """Input row count and primary key violation counts from `insert_unique`."""

    offered_rows: int
    null_keys: int
    repeated_keys: int
    stored_keys: int

    @property
    def inserted(self) -> bool:
        """Whether the batch passed primary key validation and was inserted."""
        return not (self.null_keys or self.repeated_keys or self.stored_keys)


def insert_unique(table: Table, batch: DataFrame, key: str) -> InsertResult:
    """Insert the whole batch, or nothing if a primary key is null, duplicated or already stored."""
    table.recover().create(batch.schema)
    existing_keys = table.read().select(key, F.lit(True).alias("_stored"))
    key_counts = (
        batch.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .join(existing_keys, key, "left")
    )
    row_count = F.col("_rows")
    is_null = F.col(key).isNull()
    counts = key_counts.agg(
        F.sum(row_count),
        F.sum(F.when(is_null, row_count)),
        F.count_if(~is_null & (row_count > 1)),
        F.count("_stored"),
    ).first()
    result = InsertResult(*[count or 0 for count in counts])
    if result.inserted:
        table.append(batch)
    return result
