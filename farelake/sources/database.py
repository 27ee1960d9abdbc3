"""Read and write SQL database tables over JDBC."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from farelake.session import is_local_mode
from farelake.tables.table import Table

BATCH_SIZE = 100_000
MAX_WRITE_ATTEMPTS = 3

_CONF_PREFIX = "spark.farelake.database"

# An oversized key range is split into this many equal-width subranges and counted again.
_FAN_OUT = 32

# SQLSTATE prefixes that databases return for a missing table.
_TABLE_NOT_FOUND_STATES = ("42", "S0002")


class _KeyRange(NamedTuple):
    """An inclusive key range and its row count. Both bounds are None for null keys."""

    low: int | None
    high: int | None
    rows: int


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The password is read from the named environment variable."""

    url: str
    user: str | None = None
    password_variable: str | None = None
    max_connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory database for testing. It opens no port, so it is process-local."""
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """The database named by `spark.farelake.database.url`, `.user` and `.passwordVariable`.

        Only a single-machine session may leave the URL unset; it then gets an embedded database.
        """
        if url := spark.conf.get(f"{_CONF_PREFIX}.url", None):
            user = spark.conf.get(f"{_CONF_PREFIX}.user", None)
            return cls(
                url, user, spark.conf.get(f"{_CONF_PREFIX}.passwordVariable", None)
            )
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {_CONF_PREFIX}.url to a database that all executors can reach; "
                "an embedded one is seen only by its own process"
            )
        return cls.embedded(spark)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether `table` exists, using the SQLSTATE class to detect a missing table."""
        try:
            self._ask(spark, f"SELECT 1 AS n FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if not _get_sql_state(error.java_exception).startswith(
                _TABLE_NOT_FOUND_STATES
            ):
                raise
            return False
        return True

    def replace_table(
        self, table: str, df: DataFrame, batch_size: int = BATCH_SIZE
    ) -> None:
        """Overwrite a table using batched inserts over parallel connections.

        A task that is lost just after committing is retried and inserts duplicate rows. The row
        count is therefore verified after each write, and the table is rewritten on a mismatch.
        """
        expected_count = df.count()
        writer = df.repartition(self.max_connections).write.option(
            "batchsize", batch_size
        )
        for _ in range(MAX_WRITE_ATTEMPTS):
            writer.jdbc(self.url, table, "overwrite", self._properties())
            actual_count = self._ask(
                df.sparkSession, f"SELECT COUNT(*) AS n FROM {table}"
            )[0][0]
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows where {expected_count} were written"
        )

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        range_columns: Sequence[str],
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Read a full table in parallel, in about `num_partitions` ranges of an integer column.

        Outliers and hot keys skew equal-width ranges, so the key distribution is queried first
        and the boundaries are chosen to balance row counts. A single key (including null) with
        too many rows for one partition is split further by the next column in `range_columns`.
        """
        total_rows = self._ask(spark, f"SELECT COUNT(*) AS n FROM {table}")[0][0]
        target_rows = max(
            1, math.ceil(total_rows / (num_partitions or self.max_connections))
        )
        predicates = list(self._cut(spark, table, "1 = 1", range_columns, target_rows))
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )

    def extract_table(
        self,
        table: str,
        target: Table,
        range_columns: Sequence[str],
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Overwrite `target` with a full, range-partitioned extract of `table` and return it."""
        return target.replace(
            self.read_table(target.spark, table, range_columns, num_partitions)
        )

    def _cut(
        self,
        spark: SparkSession,
        table: str,
        predicate: str,
        columns: Sequence[str],
        target_rows: int,
    ) -> Iterator[str]:
        """Yield disjoint partition predicates that cover all rows matching `predicate`."""
        if not columns:
            yield predicate
            return
        key = self._identifier(columns[0])
        null_count, partitions = 0, []
        for key_range in self._stretches(spark, table, predicate, key, [], target_rows):
            if key_range.low is None:
                null_count = key_range.rows
            elif partitions and partitions[-1].rows + key_range.rows <= target_rows:
                partitions[-1] = _KeyRange(
                    partitions[-1].low,
                    key_range.high,
                    partitions[-1].rows + key_range.rows,
                )
            else:
                partitions.append(key_range)

        # The first and last ranges are unbounded, so rows inserted after the count are also read.
        row_counts_by_condition = {f"{key} IS NULL": null_count}
        for index, partition in enumerate(partitions or [_KeyRange(None, None, 0)]):
            lower_bound = f"{key} >= {partition.low}" if index else f"{key} IS NOT NULL"
            upper_bound = (
                f" AND {key} < {partitions[index + 1].low}"
                if index + 1 < len(partitions)
                else ""
            )
            row_counts_by_condition[lower_bound + upper_bound] = partition.rows
        for condition, row_count in row_counts_by_condition.items():
            next_columns = columns[1:] if row_count > target_rows else ()
            yield from self._cut(
                spark, table, f"{predicate} AND {condition}", next_columns, target_rows
            )

    def _stretches(
        self,
        spark: SparkSession,
        table: str,
        predicate: str,
        key: str,
        bounds: list[int],
        target_rows: int,
    ) -> Iterator[_KeyRange]:
        """Yield ascending key ranges, each with at most `target_rows` rows or a single key."""
        when_clauses = "".join(
            f" WHEN {key} < {bound} THEN {index}" for index, bound in enumerate(bounds)
        )
        bucket_expr = (
            f"CASE WHEN {key} IS NULL THEN -1{when_clauses} ELSE {len(bounds)} END"
        )
        histogram = self._ask(
            spark,
            "SELECT part_no, MIN(k) AS low_key, MAX(k) AS high_key, COUNT(*) AS n "
            f"FROM (SELECT {bucket_expr} AS part_no, {key} AS k FROM {table} WHERE {predicate}) keyed "
            "GROUP BY part_no",
        )
        for _, low, high, row_count in sorted(histogram):
            if row_count <= target_rows or low == high:
                yield _KeyRange(low, high, row_count)
                continue
            step = -(-(int(high) - int(low) + 1) // _FAN_OUT)
            subrange_bounds = list(range(int(low) + step, int(high) + 1, step))
            range_predicate = f"{predicate} AND {key} BETWEEN {low} AND {high}"
            yield from self._stretches(
                spark, table, range_predicate, key, subrange_bounds, target_rows
            )

    def _ask(self, spark: SparkSession, query: str) -> list[Row]:
        """Push `query` down to the database and collect the result, which should be small."""
        result_df = spark.read.jdbc(
            self.url, f"({query}) answer", properties=self._properties()
        )
        return result_df.collect()

    def _identifier(self, name: str) -> str:
        quote_char = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def _properties(self) -> dict[str, str]:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.options,
        }
        if self.user:
            properties["user"] = self.user
        if self.password_variable:
            properties["password"] = os.environ[self.password_variable]
        return properties


def _get_sql_state(error: JavaObject | None) -> str:
    """Return the first SQLSTATE in a Java exception's cause chain, or an empty string."""
    if error is None:
        return ""
    sql_state = error.getSQLState() if "getSQLState" in dir(error) else None
    return sql_state or _get_sql_state(error.getCause())
