import uuid
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from farelake.sources.database import Database
from farelake.sources.parquet import read_with_merged_schema
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def database():
    """Return an embedded in-memory Derby database that does not open a port."""
    return Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", max_connections=4
    )


def test_read_with_merged_schema_handles_schema_drift(spark, tmp_path):
    versions = [
        {"id": pa.array([1], pa.int32()), "seats": [2], "code": [7], "fee": [0.3]},
        {"ID": [2], "SEATS": [1.5], "code": ["x"]},
        {"id": [3], "fee": pa.nulls(1)},
    ]
    for index, columns in enumerate(versions):
        pq.write_table(pa.table(columns), tmp_path / f"{index}.parquet")
    merged_df = read_with_merged_schema(
        spark, [str(tmp_path / "*.parquet"), str(tmp_path / "none*")]
    )
    assert merged_df.dtypes == [
        ("id", "bigint"),
        ("seats", "double"),
        ("code", "string"),
        ("fee", "double"),
    ]
    assert collect_sorted_rows(merged_df) == [
        (1, 2.0, "7", 0.3),
        (2, 1.5, "x", None),
        (3, None, None, None),
    ]


def test_jdbc_round_trip_preserves_values(spark, database, frame):
    df = frame(
        "k bigint, day date, at timestamp_ntz, note string, x double",
        (
            1,
            date(2021, 3, 14),
            datetime(2021, 3, 14, 2, 30, 0, 123456),
            " é'\n" * 20_000,
            0.1,
        ),
        (1, None, None, "", None),
        (None, None, None, None, None),
    )
    for _ in range(2):
        database.replace_table("t", df, batch_size=2)
    assert collect_sorted_rows(
        database.read_table(spark, "t", ["k"])
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("ranges", [1, 10])
def test_range_partitions_are_balanced_despite_skew_and_outliers(
    spark, database, ranges
):
    key_expr = """CASE WHEN id = 0 THEN -9223372036854775808 WHEN id = 1 THEN 9223372036854775807
                  WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id END AS k"""
    df = spark.range(3000).selectExpr("id", key_expr)
    database.replace_table("t", df)
    extracted_df = database.read_table(spark, "t", ["k", "id"], ranges)
    assert collect_sorted_rows(extracted_df) == collect_sorted_rows(df)
    partition_sizes_df = extracted_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 3000 / ranges


def test_extract_table_handles_empty_table(warehouse, database, frame):
    database.replace_table("t", frame("k bigint"))
    assert database.extract_table("t", warehouse.table("t"), ["k"]).isEmpty()


def test_replace_table_retries_on_row_count_mismatch(database, frame, monkeypatch):
    count_results = [[(2,)], [(1,)]]
    monkeypatch.setattr(Database, "_ask", lambda *_: count_results.pop(0))
    database.replace_table("t", frame("k bigint", (1,)))
    assert not count_results


def test_password_is_read_from_environment_and_not_exposed(
    spark, database, frame, monkeypatch
):
    # Dummy password used only in this test.
    monkeypatch.setenv("TRIPS_DB_PASSWORD", "open-sesame")
    auth_db = Database(database.url, user="app", password_variable="TRIPS_DB_PASSWORD")
    auth_db.replace_table("t", frame("k bigint", (1,)))
    assert "open-sesame" not in repr(auth_db) + get_physical_plan(
        auth_db.read_table(spark, "t", ["k"])
    )


def test_cluster_database_uses_session_config(spark, database, setting, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    setting("spark.farelake.database.url", database.url)
    setting("spark.farelake.database.user", "app")
    setting("spark.farelake.database.passwordVariable", "TRIPS_DB_PASSWORD")
    assert Database.of_session(spark) == Database(
        database.url, "app", "TRIPS_DB_PASSWORD"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_embedded_database(spark, monkeypatch, master):
    assert Database.of_session(spark).url.startswith("jdbc:derby:memory:")
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match="set spark.farelake.database.url"):
        Database.of_session(spark)
