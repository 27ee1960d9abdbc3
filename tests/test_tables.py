from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from farelake.tables.layout import Layout
from farelake.tables.loads import list_load_ids, write_load
from tests.support import InjectedFailure, collect_sorted_rows

PARTITIONED_LAYOUT = Layout(partition_by=("part",))
SCHEMA = "v int, part string"


def list_parquet_files(warehouse):
    location_uri = warehouse.spark.catalog.getDatabase(warehouse.namespace).locationUri
    return list(Path(urlparse(location_uri).path).rglob("*.parquet"))


def test_replace_removes_old_partitions_and_files(warehouse, frame):
    table = warehouse.table("t")
    table.replace(frame(SCHEMA, (1, "old")), PARTITIONED_LAYOUT)
    table.replace(frame(SCHEMA, (2, "a/b=c%"), (3, None)), PARTITIONED_LAYOUT)
    assert collect_sorted_rows(table.read()) == [(2, "a/b=c%"), (3, None)]
    assert table.partitions() == {("a/b=c%",), (None,)}
    assert len(list_parquet_files(warehouse)) == 2
    assert warehouse.names() == ["t"]


def test_replace_supports_self_referencing_query(warehouse, frame):
    table = warehouse.table("t")
    table.replace(frame("v int", (1,)))
    assert collect_sorted_rows(
        table.replace(table.read().selectExpr("v + 1 AS w"))
    ) == [(2,)]


def test_failed_replace_leaves_old_table_readable(warehouse, frame):
    table = warehouse.table("t")
    table.replace(frame("v bigint", (1,)))
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            warehouse.spark.range(9).selectExpr(
                "if(id = 8, raise_error('bad row'), id) v"
            )
        )
    assert collect_sorted_rows(warehouse.table("t").read()) == [(1,)]
    assert collect_sorted_rows(table.replace(frame("v bigint", (2,)))) == [(2,)]


@pytest.mark.parametrize(
    ("change", "after"),
    [
        (lambda table, df: table.replace(df, PARTITIONED_LAYOUT), [(4, "b")]),
        (lambda table, df: table.append(df), [(1, "a"), (2, None), (3, "c"), (4, "b")]),
        (
            lambda table, df: table.rewrite(df, [("a",), (None,), ("b",)]),
            [(3, "c"), (4, "b")],
        ),
    ],
    ids=["replace", "append", "rewrite"],
)
def test_writes_are_atomic_when_any_statement_fails(warehouse, frame, change, after):
    spark = warehouse.spark
    original_sql = SparkSession.sql
    before = [(1, "a"), (2, None), (3, "c")]
    table = warehouse.table("t")
    for fail_at in count():
        table.replace(frame(SCHEMA, *before), PARTITIONED_LAYOUT)
        counter = count(-fail_at)

        def failing_sql(session, query, counter=counter, **kwargs):
            if query.startswith(("CREATE", "INSERT", "ALTER", "DROP")) and not next(
                counter
            ):
                raise InjectedFailure
            return original_sql(session, query, **kwargs)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(SparkSession, "sql", failing_sql)
            try:
                change(table, frame(SCHEMA, (4, "b")))
                break
            except InjectedFailure:
                visible_rows = collect_sorted_rows(spark.table(table.sql_name))
        assert visible_rows in (before, after)
        table.append(frame(SCHEMA, (5, "a")))
        assert collect_sorted_rows(spark.table(table.sql_name)) == [
            *visible_rows,
            (5, "a"),
        ]
    assert fail_at >= 2 and collect_sorted_rows(spark.table(table.sql_name)) == after
    assert len(list_parquet_files(warehouse)) == len(after)


def test_plain_spark_table_recovers_from_interrupted_migration(
    warehouse, frame, stopped_at
):
    frame("v int", (1,)).write.saveAsTable(warehouse.sql_name("t"))
    table = warehouse.table("t")
    with stopped_at(
        SparkSession, "sql", when=lambda _, query: query.startswith("CREATE VIEW")
    ):
        table.append(frame("v int", (2,)))
    assert collect_sorted_rows(table.recover().read()) == [(1,), (2,)]


def test_append_matches_columns_by_name_and_evolves_schema(warehouse, frame):
    table = warehouse.table("t")
    table.append(frame("a int, part string, b int", (1, "x", 2)), PARTITIONED_LAYOUT)
    table.append(frame("c string, A int, part string", ("new", 3, "y")))
    assert collect_sorted_rows(table.read()) == [
        (1, 2, None, "x"),
        (3, None, "new", "y"),
    ]


def test_write_load_overwrites_only_matching_load_id(warehouse, frame):
    table = warehouse.table("t")
    for load_id, value in [("01", 1), ("2", 2), ("2", 3)]:
        write_load(table, frame("v int", (value,)), load_id)
    assert collect_sorted_rows(table.read()) == [(1, "01"), (3, "2")]
    assert list_load_ids(table) == {"01", "2"}
    write_load(table, frame("v int"), "2")
    assert collect_sorted_rows(table.read()) == [(1, "01")]


def test_replace_where_rejects_mismatched_partitioning(warehouse, frame):
    table = warehouse.table("t")
    table.replace(frame(SCHEMA, (1, "a")))
    with pytest.raises(ValueError, match="not partitioned by"):
        table.replace_where(frame(SCHEMA, (2, "b")), PARTITIONED_LAYOUT, ["b"])
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_replace_where_preserves_other_partitions_of_plain_spark_table(
    warehouse, frame
):
    frame(SCHEMA, (1, "a"), (2, "b")).write.partitionBy("part").saveAsTable(
        warehouse.sql_name("t")
    )
    warehouse.table("t").replace_where(
        frame(SCHEMA, (3, "b")), PARTITIONED_LAYOUT, ["b"]
    )
    assert collect_sorted_rows(warehouse.read("t")) == [(1, "a"), (3, "b")]


def test_writes_leave_session_config_unchanged(warehouse, frame):
    original_conf = warehouse.spark.conf.getAll
    write_load(warehouse.table("t"), frame("v int", (1,)), "load")
    assert warehouse.spark.conf.getAll == original_conf


def test_truncate_preserves_schema(warehouse, frame):
    table = warehouse.table("t")
    table.replace(frame("v int", (1,)))
    table.truncate()
    assert (table.read().dtypes, table.read().count()) == ([("v", "int")], 0)


def test_register_external_does_not_replace_managed_table(warehouse, frame, tmp_path):
    frame("v int", (1,)).write.parquet(str(tmp_path / "files"))
    for _ in range(2):
        assert collect_sorted_rows(
            warehouse.register_external("e", str(tmp_path / "files"))
        ) == [(1,)]
    warehouse.table("t").replace(frame("v int", (2,)))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        warehouse.register_external("t", str(tmp_path / "files"))


def test_materialized_view_changes_only_when_refreshed(warehouse, frame):
    base_table = warehouse.table("base")
    base_table.append(frame("v int", (1,)))
    query = f"SELECT sum(v) AS total FROM {base_table.sql_name}"
    warehouse.create_materialized_view("totals", query)
    base_table.append(frame("v int", (2,)))
    assert collect_sorted_rows(warehouse.create_materialized_view("totals", query)) == [
        (1,)
    ]
    assert collect_sorted_rows(warehouse.refresh_materialized_view("totals")) == [(3,)]


def test_rewrite_rejects_rows_outside_target_partitions(warehouse, frame):
    table = warehouse.table("t")
    table.replace(frame(SCHEMA, (1, "a"), (2, "b")), PARTITIONED_LAYOUT)
    with pytest.raises(ValueError, match="outside the partitions"):
        table.rewrite(frame(SCHEMA, (3, "b")), [("a",)])
    assert collect_sorted_rows(warehouse.table("t").read()) == [(1, "a"), (2, "b")]
