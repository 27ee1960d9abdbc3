from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from farelake.changes.cursor import IncrementalTable
from farelake.changes.edits import delete_where, rename_columns
from farelake.changes.history import SnapshotHistory
from farelake.changes.merge import InsertResult, insert_unique, replace_groups, upsert
from farelake.changes.payments import (
    PAYMENT_SCHEMA,
    PAYMENTS,
    merge_payments,
    read_payments,
)
from farelake.changes.resources import load_resource
from farelake.layout.days import monthly_layout, filter_date_range
from farelake.operators.ranking import descending
from farelake.sources.resources import Resource, resource
from farelake.tables.files import FileTable
from farelake.tables.layout import DEFAULT_LAYOUT, Layout
from farelake.tables.loads import get_rejects_table
from farelake.tables.table import Table
from tests.support import get_physical_plan, collect_sorted_rows, count_scanned_rows

PARTITIONED_LAYOUT = Layout(partition_by=("part",))
KEYED_SCHEMA = "k int, v int, part string"


def list_partition_files(table, partition):
    return {path for path in table.read().inputFiles() if f"/part={partition}/" in path}


@pytest.mark.parametrize("layout", [DEFAULT_LAYOUT, PARTITIONED_LAYOUT])
def test_delete_keeps_rows_where_condition_is_null(warehouse, frame, layout):
    table = warehouse.table("t")
    table.replace(
        frame(KEYED_SCHEMA, (1, -1, None), (2, None, None), (3, 1, "a"), (3, 1, "a")),
        layout,
    )
    for _ in range(2):
        delete_where(table, F.col("v") < 0)
        assert collect_sorted_rows(table.read(), "k") == [(2,), (3,), (3,)]


def test_delete_drops_empty_partitions_without_rewriting_others(warehouse, frame):
    table = warehouse.table("t")
    table.replace(
        frame(KEYED_SCHEMA, (1, -1, "emptied"), (2, -1, None), (3, 1, "clean")),
        PARTITIONED_LAYOUT,
    )
    unaffected_files = list_partition_files(table, "clean")
    delete_where(table, F.col("v") < 0)
    assert table.partitions() == {("clean",)}
    assert set(table.read().inputFiles()) == unaffected_files


def test_interrupted_rename_preserves_rows(warehouse, frame, stopped_at):
    table = warehouse.table("t")
    table.replace(frame(KEYED_SCHEMA, (1, 2, "a")), Layout(("part",), ("k",)))
    new_names = {"k": "id", "part": "area"}
    with stopped_at(Table, "_publish"):
        rename_columns(table, new_names)
    assert collect_sorted_rows(warehouse.read("t"), "k") == [(1,)]
    rename_columns(table, new_names)
    assert collect_sorted_rows(table.read(), "id", "v", "area") == [(1, 2, "a")]
    assert table.layout() == Layout(("area",), ("id",))


def test_renaming_timestamp_column_preserves_partitioning_and_pruning(warehouse, frame):
    table = warehouse.table("t")
    monthly_rows = [(datetime(2020, month, 9),) for month in (1, 2, 3)]
    table.replace(frame("at timestamp_ntz", *monthly_rows), monthly_layout("at"))
    rename_columns(table, {"at": "pickup"})
    table.append(frame("pickup timestamp_ntz", *monthly_rows))
    catalog_df = warehouse.spark.table(table.sql_name)
    assert catalog_df.columns == ["pickup", "pickup_month"]
    assert (
        count_scanned_rows(
            filter_date_range(catalog_df, "pickup", date(2020, 2, 3), date(2020, 2, 20))
        )
        == 2
    )


@pytest.mark.parametrize("new_names", [{"typo": "x"}, {"k": "V"}, {"k": "x", "v": "x"}])
def test_rename_rejects_unknown_columns_and_name_collisions(
    warehouse, frame, new_names
):
    table = warehouse.table("t")
    table.replace(frame(KEYED_SCHEMA, (1, 2, "a")))
    with pytest.raises(ValueError, match="no columns named|clash"):
        rename_columns(table, new_names)
    assert table.read().columns == ["k", "v", "part"]


@pytest.mark.parametrize("layout", [DEFAULT_LAYOUT, PARTITIONED_LAYOUT])
@pytest.mark.parametrize(
    ("batch_wins", "winner"), [(True, (1, 4, "b")), (False, (1, 9, "a"))]
)
def test_upsert_resolves_conflicts_by_batch_or_sort_order(
    warehouse, frame, layout, batch_wins, winner
):
    table = warehouse.table("t")
    for batch in (
        [(1, 9, "a"), (2, 1, "a")],
        [(1, 3, "b"), (1, 4, "b"), (3, None, None)],
    ):
        upsert(
            table,
            frame(KEYED_SCHEMA, *batch),
            ["k"],
            descending("v"),
            layout=layout,
            batch_wins=batch_wins,
        )
    assert collect_sorted_rows(table.read()) == [winner, (2, 1, "a"), (3, None, None)]


@pytest.mark.parametrize(
    "step", [(FileTable, "insert"), (Table, "_publish"), (FileTable, "drop_partitions")]
)
def test_interrupted_upsert_can_be_retried(warehouse, frame, stopped_at, step):
    table = warehouse.table("t")
    table.replace(
        frame(KEYED_SCHEMA, (1, 0, "left"), (2, 0, "joined"), (3, 0, "other")),
        PARTITIONED_LAYOUT,
    )
    unaffected_files = list_partition_files(table, "other")
    batch_df = frame(KEYED_SCHEMA, (1, 1, "joined"))
    with stopped_at(*step):
        upsert(table, batch_df, ["k"])
    upsert(table, batch_df, ["k"])
    assert collect_sorted_rows(table.read()) == [
        (1, 1, "joined"),
        (2, 0, "joined"),
        (3, 0, "other"),
    ]
    assert table.partitions() == {("joined",), ("other",)}
    assert list_partition_files(table, "other") == unaffected_files


def test_upsert_after_interrupted_partition_move_keeps_keys_unique(
    warehouse, frame, stopped_at
):
    table = warehouse.table("t")
    table.replace(frame(KEYED_SCHEMA, (1, 0, "a")), PARTITIONED_LAYOUT)
    with stopped_at(
        FileTable, "drop_partitions", when=lambda _, partitions: partitions
    ):
        upsert(table, frame(KEYED_SCHEMA, (1, 1, "b")), ["k"])
    upsert(table, frame(KEYED_SCHEMA, (2, 1, "a")), ["k"])
    assert collect_sorted_rows(table.read()) == [(1, 1, "b"), (2, 1, "a")]


def test_upsert_writes_once_without_window_or_sort_merge_join(
    warehouse, frame, monkeypatch
):
    table = warehouse.table("t")
    plans = []
    original_insert = FileTable.insert
    table.replace(frame(KEYED_SCHEMA, (1, 0, "a"), (2, 0, "a")), PARTITIONED_LAYOUT)

    def spy_insert(file_table, df, *args):
        plans.append(get_physical_plan(df))
        original_insert(file_table, df, *args)

    monkeypatch.setattr(FileTable, "insert", spy_insert)
    upsert(table, frame(KEYED_SCHEMA, (1, 1, "a")), ["k"])
    assert (
        len(plans) == 1 and "Window" not in plans[0] and "SortMergeJoin" not in plans[0]
    )


def test_replace_groups_rewrites_only_affected_bucket(spark, warehouse):
    table = warehouse.table("t")
    initial_df = spark.range(1000).selectExpr("id % 200 AS k", "0 AS v")
    replace_groups(table, initial_df, initial_df.select("k"), "first")
    files_before = set(table.read().inputFiles())
    batch_df = spark.sql("SELECT 7L AS k, 1 AS v")
    for _ in range(2):
        replace_groups(table, batch_df, batch_df.select("k"), "second")
    assert (
        collect_sorted_rows(table.read().filter("k = 7"), "v") == [(1,)]
        and table.read().count() == 996
    )
    rewritten_dirs = {
        path.rpartition("/")[0]
        for path in files_before - set(table.read().inputFiles())
    }
    assert len(rewritten_dirs) == 1 < len(files_before) / 10


def test_replace_groups_uses_broadcast_join_for_large_batch(
    spark, warehouse, setting, monkeypatch
):
    table = warehouse.table("t")
    initial_df = spark.range(1000).selectExpr("id % 200 AS k", "0 AS v")
    replace_groups(table, initial_df, initial_df.select("k"), "first")
    plans, original_exchange = [], Table.exchange

    def spy_exchange(table, df, partitions):
        plans.append(get_physical_plan(df))
        original_exchange(table, df, partitions)

    monkeypatch.setattr(Table, "exchange", spy_exchange)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    # An RDD-backed DataFrame has no size estimate, so it is treated as large.
    batch_df = spark.sparkContext.parallelize([(7, 1), (500, 1)], 1).toDF(
        "k bigint, v int"
    )
    replace_groups(table, batch_df, batch_df.select("k"), "second")
    assert collect_sorted_rows(table.read().filter("k IN (7, 500)"), "k", "v") == [
        (7, 1),
        (500, 1),
    ]
    assert table.read().count() == 997
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_payment_updates_with_null_ride_id_are_rejected_once(warehouse, frame):
    day = date(2021, 6, 1)
    noon = datetime(2021, 6, 1, 12)
    updates_df = frame(
        PAYMENT_SCHEMA,
        (7, day, "paid", 5.0, noon, 1, 1),
        (7, day, "booked", 5.0, None, 2, 1),
        (None, day, "paid", 1.0, noon, 3, 1),
    )
    assert read_payments(warehouse).isEmpty()
    for _ in range(2):
        merge_payments(warehouse, updates_df, "1")
    assert collect_sorted_rows(
        read_payments(warehouse), "ride_id", "payment_status"
    ) == [(7, "paid")]
    assert collect_sorted_rows(
        get_rejects_table(warehouse.table(PAYMENTS)).read(), "update_id"
    ) == [(3,)]


def test_insert_unique_rejects_whole_batch_on_key_violation(warehouse, frame):
    table = warehouse.table("t")
    cases = [
        (["a"], InsertResult(1, 0, 0, 0)),
        (["b", None, None], InsertResult(3, 2, 0, 0)),
        (["c", "c", "a", "a"], InsertResult(4, 0, 2, 1)),
        ([], InsertResult(0, 0, 0, 0)),
        (["b", "A"], InsertResult(2, 0, 0, 0)),
    ]
    for keys, expected in cases:
        assert (
            insert_unique(table, frame("k string", *[(key,) for key in keys]), "k")
            == expected
        )
    assert collect_sorted_rows(table.read()) == [("A",), ("a",), ("b",)]


def test_snapshot_history_adds_version_only_on_change(warehouse, frame):
    history = SnapshotHistory(warehouse.table("t"), "id", ("plate",), as_of="at")
    snapshots = [
        (1, "a"),
        (2, "a"),
        (3, None),
        (3, None),
        (4, None),
        (5, "a"),
        (3, None),
    ]
    for as_of, plate in snapshots:
        history.append(
            frame("id int, plate string, at int", (1, plate, as_of), (1, plate, as_of))
        )
    assert collect_sorted_rows(history.read()) == [
        (1, 1, "a", 1, 3, False),
        (1, 2, None, 3, 5, False),
        (1, 3, "a", 5, None, True),
    ]


@pytest.fixture
def cursor_table(warehouse):
    return IncrementalTable(
        warehouse.table("t"), ["feed"], "at", F.lit(10), content=["at", "note"]
    )


def test_records_at_watermark_are_loaded_exactly_once(cursor_table, frame):
    schema = "feed int, at int, note string"
    first_batch = [
        (1, 9, "old"),
        (1, 10, "at start"),
        (1, 20, None),
        (1, 20, None),
        (1, None, "none"),
    ]
    second_batch = [
        *first_batch,
        (1, 20, "new tie"),
        (1, 15, "late"),
        (2, 15, "other feed"),
    ]
    cursor_table.append_new(frame(schema, *first_batch), "a")
    report_df = cursor_table.append_new(frame(schema, *second_batch), "b")
    assert collect_sorted_rows(report_df) == [(1, 1, 3, 2, 1, 20), (2, 1, 0, 0, 0, 15)]

    assert collect_sorted_rows(
        cursor_table.append_new(frame(schema, *second_batch), "c"), "loaded_rows"
    ) == [
        (0,),
        (0,),
    ]
    assert cursor_table.table.read().count() == 5
    watermarks_df = cursor_table.with_marks(frame("feed int", (1,), (2,), (3,)), "mark")
    assert collect_sorted_rows(watermarks_df) == [(1, 20), (2, 15), (3, 10)]
    assert collect_sorted_rows(cursor_table.state.read(), "feed", "mark") == [
        (1, 20),
        (1, 20),
        (2, 15),
    ]
    with pytest.raises(ValueError, match="already holds"):
        cursor_table.append_new(frame(schema), "a")


def test_failure_before_state_write_does_not_lose_or_duplicate_rows(
    cursor_table, frame, stopped_at
):
    schema = "feed int, at int, note string"
    records = [(1, 11, "x"), (1, 12, "y")]
    with stopped_at(IncrementalTable, "_record_state"):
        cursor_table.append_new(frame(schema, *records), "a")
    cursor_table.append_new(frame(schema, *records, (1, 12, "z")), "b")
    assert collect_sorted_rows(cursor_table.table.read(), "note") == [
        ("x",),
        ("y",),
        ("z",),
    ]


def test_small_watermark_table_is_broadcast(cursor_table, frame, setting):
    records_df = frame("feed int, at int, note string", (1, 11, "x"))
    cursor_table.append_new(records_df, "a")
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "BroadcastHashJoin" in get_physical_plan(
        cursor_table.with_marks(records_df, "mark")
    )


def test_records_below_watermark_are_not_transformed(cursor_table, frame):
    def transform(df):
        return df.withColumn(
            "note", F.expr("if(at < 10, raise_error('too old'), 'typed')")
        )

    cursor_table.append_new(frame("feed int, at int", (1, 9), (1, 10)), "a", transform)
    assert collect_sorted_rows(cursor_table.table.read(), "at", "note") == [
        (10, "typed")
    ]


def test_resource_receives_stored_watermark(warehouse, frame, stopped_at):
    @resource("n int, note string", cursor="n", initial_value=2)
    def counts(params):
        yield [{"n": n} for n in range(params["mark"], params["last"] + 1)]
        yield {"n": params["mark"], "note": f"up to {params['last']}"}

    with stopped_at(IncrementalTable, "_record_state"):
        load_resource(warehouse, counts, frame("last int", (3,)))
    load_resource(warehouse, counts, frame("last int", (4,)))
    assert collect_sorted_rows(
        warehouse.read("counts"), "n", "note", "_start_mark"
    ) == [
        (2, None, 2),
        (2, "up to 3", 2),
        (3, None, 2),
        (3, "up to 4", 3),
        (4, None, 3),
    ]


@pytest.mark.parametrize("schema", ["k string, v bigint", None])
@pytest.mark.parametrize(
    ("disposition", "values"),
    [("replace", [3]), ("append", [1, 2, 3]), ("merge", [2, 3])],
)
def test_load_resource_respects_write_disposition(
    warehouse, frame, schema, disposition, values
):
    echo = Resource("echo", lambda params: [params], schema, disposition, key="k")
    for batch in ([("a", 1), ("b", 2)], [("a", 3)]):
        load_resource(warehouse, echo, frame("k string, v bigint", *batch))
    assert collect_sorted_rows(warehouse.read("echo"), "v") == [
        (value,) for value in values
    ]
