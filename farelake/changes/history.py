"""A slowly changing dimension (SCD Type 2) stored as an append-only table of versions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.operators.ranking import descending, first_per_key
from farelake.tables.table import Table


@dataclass(frozen=True)
class SnapshotHistory:
    """Version history of entities identified by `key`, built from snapshots of their `attributes`.

    `as_of` names the column that holds the snapshot's effective time.
    """

    table: Table
    key: str
    attributes: tuple[str, ...]
    as_of: str

    def create(self, snapshot_schema: StructType) -> None:
        """Create an empty history table for this snapshot schema if it does not exist."""
        schema = StructType(
            [snapshot_schema[name] for name in (self.key, *self.attributes)]
        )
        schema.add("valid_from", snapshot_schema[self.as_of].dataType).add(
            "version_no", "integer"
        )
        self.table.create(schema)

    def append(self, snapshot: DataFrame) -> None:
        """Append a version for each entity that is new or differs from its latest version.

        Existing rows are never modified. Snapshot rows no newer than the entity's latest version
        are ignored, so loads are idempotent, even after a partial failure.
        """
        self.create(snapshot.schema)
        source_df = snapshot.select(
            self.key, *self.attributes, F.col(self.as_of).alias("valid_from")
        )
        source_df = first_per_key(
            source_df, [self.key], descending("valid_from", *self.attributes)
        )
        latest_df = first_per_key(
            self.table.read(), [self.key], descending("version_no")
        ).select(
            self.key,
            F.struct(*self.attributes).alias("_attributes"),
            F.col("valid_from").alias("_since"),
            "version_no",
        )
        is_new = F.col("version_no").isNull()
        has_changed = F.struct(*self.attributes) != F.col("_attributes")
        changes = (
            source_df.join(latest_df, self.key, "left")
            .filter(is_new | (has_changed & (F.col("valid_from") > F.col("_since"))))
            .withColumn("version_no", F.coalesce("version_no", F.lit(0)) + 1)
        )
        self.table.append(changes.drop("_attributes", "_since"))

    def read(self) -> DataFrame:
        """Return all versions with `valid_to` (the next version's `valid_from`) and `is_current`.

        An entity has at most one version per snapshot, so its window partition stays small.
        """
        valid_to = F.lead("valid_from").over(
            Window.partitionBy(self.key).orderBy("version_no")
        )
        versions = self.table.read().select(
            self.key,
            "version_no",
            *self.attributes,
            "valid_from",
            valid_to.alias("valid_to"),
        )
        return versions.withColumn("is_current", F.col("valid_to").isNull())
