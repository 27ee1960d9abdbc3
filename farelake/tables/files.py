"""Plain managed tables in the Spark catalog, each a directory of files modified in place."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.functions.macros import (
    format_properties,
    format_column_definitions,
    sql_literal,
    quoted,
)
from farelake.session import temporary_setting
from farelake.tables.layout import DEFAULT_LAYOUT, Layout, Partition

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LAYOUT_PROPERTY = "farelake.layout"
_PARTITIONS_PER_STATEMENT = 1000

# Overwrite only the partitions that receive data.
_DYNAMIC_OVERWRITE = ("spark.sql.sources.partitionOverwriteMode", "dynamic")


@dataclass(frozen=True)
class CatalogObject:
    """A reference to a table or view in the Spark catalog, which may not exist yet."""

    spark: SparkSession
    namespace: str
    name: str
    file_format: str = "parquet"

    @property
    def sql_name(self) -> str:
        """The quoted, namespace-qualified SQL identifier."""
        return f"{quoted(self.namespace)}.{quoted(self.name)}"

    def beside(self, suffix: str) -> Self:
        """Return a sibling object with `suffix` appended to the name, such as a rejects table."""
        return replace(self, name=self.name + suffix)

    def exists(self) -> bool:
        """Return whether the object exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql_name)

    def describe(self) -> dict:
        """Return the object's extended catalog metadata."""
        metadata_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.sql_name} AS JSON")
        return json.loads(metadata_df.collect()[0][0])


@dataclass(frozen=True)
class FileTable(CatalogObject):
    """A table whose directory can be read directly by other tools and streams.

    Spark replaces partitions one at a time, so readers may see a partial write. `Table` builds
    on this class to provide atomic writes.
    """

    def read(self) -> DataFrame:
        """Read the table. Partition columns come last."""
        return self.spark.table(self.sql_name)

    def location(self) -> str:
        """Return the directory that holds the table's data files."""
        return self.describe()["location"]

    def layout(self) -> Layout:
        """Return the layout saved at creation, or just the partitioning if created elsewhere."""
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name}").collect()
        )
        if layout_json := properties.get(_LAYOUT_PROPERTY):
            return Layout.from_json(layout_json)
        return Layout(tuple(self.describe().get("partition_columns", ())))

    def partitions(
        self, partition_spec: Mapping[str, object] | None = None
    ) -> set[Partition]:
        """Return the catalog partitions matching `partition_spec`, with values as strings."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.sql_name} {_format_partition_spec(partition_spec or {})}"
        ).collect()
        return {
            tuple(map(_parse_partition_value, path.split("/")))
            for (path,) in partition_rows
        }

    def create(
        self,
        schema: StructType,
        layout: Layout = DEFAULT_LAYOUT,
        outer: str | None = None,
    ) -> None:
        """Create the table if absent. `outer` adds a top-level integer partition column."""
        options = (
            {"maxRecordsPerFile": str(layout.rows_per_file)}
            if layout.rows_per_file
            else {}
        )
        columns = format_column_definitions(schema.fields) + (
            f", {outer} int" if outer else ""
        )
        partition_columns = ", ".join(
            map(quoted, filter(None, (outer, *layout.partition_by)))
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({columns}) USING {self.file_format} "
            + (f"OPTIONS ({format_properties(options)}) " if options else "")
            + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
            + f"TBLPROPERTIES ({format_properties({_LAYOUT_PROPERTY: layout.to_json()})})"
        )

    def insert(
        self,
        df: DataFrame,
        layout: Layout,
        partition_spec: Mapping[str, object] | None = None,
    ) -> None:
        """Append rows by column name under a static `partition_spec`, adding any new columns."""
        self._write("INTO", df, layout, partition_spec or {})

    def overwrite_partitions(
        self, df: DataFrame, layout: Layout, *, emptied: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in `df` and drop those in `emptied`."""
        self.create(layout.completed(df).schema, layout)
        if not layout.partition_by or self.layout().partition_by != layout.partition_by:
            raise ValueError(
                f"{self.sql_name} is not partitioned by {layout.partition_by}"
            )
        with temporary_setting(df.sparkSession, *_DYNAMIC_OVERWRITE):
            self._write("OVERWRITE", df, layout, {})
        self.drop_partitions(emptied)

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop the given partitions from the table."""
        columns = self.describe()["partition_columns"] if partitions else ()
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            specs = ", ".join(
                _format_partition_spec(dict(zip(columns, values, strict=True)))
                for values in batch
            )
            self.spark.sql(f"ALTER TABLE {self.sql_name} DROP IF EXISTS {specs}")

    def drop(self) -> None:
        """Drop the table, if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")

    def _write(
        self, mode: str, df: DataFrame, layout: Layout, partition_spec: Mapping
    ) -> None:
        df = layout.completed(df)
        input_columns = {name.lower() for name in df.columns}
        aligned_df = df.selectExpr(
            *[
                (
                    quoted(column.name)
                    if column.name.lower() in input_columns
                    else f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
                )
                for column in self._widen(df.schema)
                if column.name not in partition_spec
            ]
        )
        target = f"{self.sql_name} {_format_partition_spec(partition_spec, layout.partition_by)}"
        target = target.replace("{", "{{").replace("}", "}}")
        df.sparkSession.sql(
            f"INSERT {mode} {target} TABLE {{rows}}", rows=layout.arrange(aligned_df)
        )

    def _widen(self, schema: StructType) -> StructType:
        """Add any new columns in `schema` to the table and return the evolved schema."""
        table_schema = self.read().schema
        existing_columns = {name.lower() for name in table_schema.names}
        new_columns = [
            column for column in schema if column.name.lower() not in existing_columns
        ]
        if not new_columns:
            return table_schema
        self.spark.sql(
            f"ALTER TABLE {self.sql_name} ADD COLUMNS ({format_column_definitions(new_columns)})"
        )
        return self.read().schema


def _format_partition_spec(
    static_values: Mapping[str, object], dynamic_columns: Sequence[str] = ()
) -> str:
    parts = [
        f"{quoted(name)} = {sql_literal(value)}"
        for name, value in static_values.items()
    ]
    parts += map(quoted, dynamic_columns)
    return f"PARTITION ({', '.join(parts)})" if parts else ""


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.partition("=")[2])
    return None if value == _NULL_PARTITION else value
