"""Helpers shared by the tests."""

from __future__ import annotations

import gzip
import io
import json
import math
import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import Feed
from farelake.session import literal_frame
from farelake.sources.archive import ResponseArchive


class InjectedFailure(Exception):
    """Raised by a test to stop a job at a chosen point."""


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same rows as the query, comparing only the query's columns."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [
        c for c in actual.column_names if c in expected.column_names
    ] == expected.column_names
    actual_rows = _sorted_rows(actual.select(expected.column_names))
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for got, wanted in zip(actual_rows, expected_rows, strict=True):
        assert all(map(_is_close, got, wanted)), (got, wanted)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only `columns` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query that has no joins or shuffles and return its file scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total number of input records read across its stages."""
    context = spark.sparkContext._jsc.sc()
    group_id = uuid.uuid4().hex
    context.setJobGroup(group_id, "counting the rows read", False)
    try:
        job()
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        s
        for j in tracker.getJobIdsForGroup(group_id)
        for s in tracker.getJobInfo(j).stageIds
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def make_raw_trips(spark: SparkSession, feed: Feed, *trips: dict) -> DataFrame:
    """Build raw trips from defaults and overrides. `pickup` and `dropoff` take ISO strings."""
    defaults = {
        "vendorid": 1,
        "pickup": "2020-01-05 10:00:00",
        "dropoff": "2020-01-05 10:30:00",
        "pulocationid": 1,
        "dolocationid": 2,
        "total_amount": 10.0,
        "filename": f"{feed.table}_2020-01.csv",
        "record_loaded_at": "2020-02-01 00:00:00",
    }
    aliases = {feed.pickup_time: "pickup", feed.dropoff_time: "dropoff"}
    columns = {
        **feed.columns,
        "filename": "string",
        "record_loaded_at": "timestamp_ntz",
    }

    def get_value(trip: dict, column: str) -> object:
        value = {**defaults, **trip}.get(aliases.get(column, column))
        is_timestamp = value is not None and columns[column] == "timestamp_ntz"
        return datetime.fromisoformat(value) if is_timestamp else value

    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return literal_frame(
        spark, [[get_value(trip, c) for c in columns] for trip in trips], schema
    )


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file, gzipped if the suffix is `.gz`, and return its path."""
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def write_month(
    output_dir: Path, feed: Feed, month: str, *amounts: object, ending: str = ".csv"
) -> str:
    """Write a feed's monthly CSV file with one trip per total amount and return its path."""
    header = f"VendorID,{feed.pickup_time},PULocationID,DOLocationID,payment_type,total_amount"
    lines = [
        f"{n},{month}-05 10:00:00,1,2,1,{amount}" for n, amount in enumerate(amounts)
    ]
    return write_lines(output_dir / f"{feed.table}_{month}{ending}", header, *lines)


def recorded(
    spark: SparkSession, listings: Mapping[tuple[int, int], Sequence]
) -> ResponseArchive:
    """Build a response archive from a mapping of (feed_id, poll_no) to pages.

    Each page is a list of records, a raw body string, an HTTP error code, or None for no response.
    """
    responses = []
    for (feed_id, poll_no), pages in listings.items():
        for page_no, page in enumerate(pages, 1):
            if page is not None:
                status = page if isinstance(page, int) else 200
                body = page if isinstance(page, str) else json.dumps(page)
                responses.append(
                    (len(responses), feed_id, poll_no, page_no, status, body)
                )
    schema = (
        "response_id bigint, feed_id bigint, poll_no int, page_no int, "
        "http_status int, body_text string"
    )
    return ResponseArchive(literal_frame(spark, responses, schema))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float values first, so the order tolerates floating-point differences."""

    def normalize_timezone(value: object) -> object:
        return (
            value.astimezone(UTC)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    def sort_key(row: tuple) -> tuple:
        doubles = [(math.isnan(v), v) for v in row if isinstance(v, float)]
        return [("" if isinstance(v, float) else repr(v)) for v in row], doubles

    columns = [map(normalize_timezone, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns, strict=True), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
