"""A namespace in Spark's catalog that jobs load their tables into."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.functions.macros import (
    format_properties,
    format_column_definitions,
    sql_literal,
    quoted,
)
from farelake.session import qualify_path, create_scratch_dir
from farelake.tables.files import FileTable
from farelake.tables.table import STORE_NAME_PATTERN, Table

_DEFINITION_SUFFIX = "___definition"


@dataclass(frozen=True)
class Warehouse:
    """The tables and views of one namespace."""

    spark: SparkSession
    namespace: str

    @classmethod
    def create(
        cls, spark: SparkSession, namespace: str, location: str | None = None
    ) -> Warehouse:
        """Open a namespace, creating it if absent at `location` or Spark's default location."""
        location_clause = (
            f" LOCATION {sql_literal(qualify_path(spark, location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)}{location_clause}")
        return cls(spark, namespace)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty namespace in shared scratch storage for the application's lifetime."""
        warehouse = cls.create(
            spark, f"scratch_{uuid.uuid4().hex}", create_scratch_dir(spark)
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(warehouse._forget)
        return warehouse

    def sql_name(self, name: str) -> str:
        """Return the quoted, namespace-qualified SQL identifier of a table or view."""
        return f"{quoted(self.namespace)}.{quoted(name)}"

    def names(self) -> list[str]:
        """List the table and view names in the namespace, excluding backing tables."""
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {quoted(self.namespace)}"
        ).collect()
        persistent_names = [row.tableName for row in table_rows if not row.isTemporary]
        return sorted(
            name for name in persistent_names if not STORE_NAME_PATTERN.fullmatch(name)
        )

    def table(self, name: str) -> Table:
        """Return a handle to a table with atomic writes."""
        return Table(self.spark, self.namespace, name)

    def file_table(self, name: str) -> FileTable:
        """Return a handle to a table written in place, for consumers that read its files."""
        return FileTable(self.spark, self.namespace, name)

    def read(self, name: str) -> DataFrame:
        """Refresh and read a table or view, picking up writes from other sessions."""
        return self.table(name).refresh().read()

    def register_external(
        self,
        name: str,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Register a file or directory as an external table.

        If `schema` is omitted, it is inferred from the files. Registering again picks up new
        columns and partitions. Fails if a managed table or view already has the name.
        """
        table = self.sql_name(name)
        catalog = self.spark.catalog
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType == "EXTERNAL"
        ):
            self.spark.sql(f"DROP TABLE {table}")
        columns = f"({format_column_definitions(schema.fields)}) " if schema else ""
        partition_clause = f"PARTITIONED BY ({', '.join(map(quoted, partition_by))}) "
        self.spark.sql(
            f"CREATE TABLE {table} {columns}USING {file_format} "
            f"{f'OPTIONS ({format_properties(options)}) ' if options else ''}"
            f"{partition_clause if partition_by else ''}"
            f"LOCATION {sql_literal(qualify_path(self.spark, path))}"
        )
        if partition_by:
            catalog.recoverPartitions(table)
        return self.spark.table(table)

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view, which is recomputed on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")
        return self.spark.table(self.sql_name(name))

    def create_materialized_view(self, name: str, query: str) -> DataFrame:
        """Materialize `query` unless `name` exists. The result changes only when refreshed."""
        if self.table(name).exists():
            return self.read(name)
        self.create_view(name + _DEFINITION_SUFFIX, query)
        return self.refresh_materialized_view(name)

    def refresh_materialized_view(self, name: str) -> DataFrame:
        """Rerun a materialized view's query and replace the stored result."""
        return self.table(name).replace(self.read(name + _DEFINITION_SUFFIX))

    def _forget(self) -> None:
        """Drop a scratch namespace from the metastore if a Spark session is still active."""
        if SparkSession.getActiveSession():
            self.spark.sql(f"DROP DATABASE IF EXISTS {quoted(self.namespace)} CASCADE")
