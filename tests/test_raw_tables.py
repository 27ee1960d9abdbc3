import pytest

from farelake.feeds import GREEN
from farelake.plans.raw import (
    CHANGES_SUFFIX,
    append_trips,
    get_changed_months,
    read_change_log,
    raw_layout,
    reload_files,
)
from farelake.session import materialized
from farelake.tables.table import Table
from tests.support import make_raw_trips, collect_sorted_rows, count_input_rows

MARCH = {"pickup": "2020-03-01 00:00:00", "filename": "a.csv"}


@pytest.fixture
def table(warehouse):
    return warehouse.table(GREEN.table)


def get_logged_months(table):
    return get_changed_months(table, read_change_log(table))


def test_append_trips_scans_input_once(spark, table):
    trips_df = materialized(
        make_raw_trips(spark, GREEN, *[{"vendorid": n} for n in range(5000)])
    )
    for _ in range(2):
        assert (
            count_input_rows(spark, lambda: append_trips(table, GREEN, trips_df))
            == 5000
        )
    assert table.read().count() == 10000 and get_logged_months(table) == {"2020-01-01"}


def test_change_log_includes_null_pickup_times_and_excludes_null_vendors(spark, table):
    trips = [{}, {}, {"pickup": None}, MARCH | {"vendorid": None}, {"filename": None}]
    append_trips(
        table,
        GREEN,
        make_raw_trips(spark, GREEN, *trips, {"pickup": "0001-01-31 23:59:59"}),
    )
    assert get_logged_months(table) == {"0001-01-01", "2020-01-01", None}
    assert table.read().count() == 6


def test_empty_or_null_vendor_loads_log_no_changes(spark, table):
    null_vendor_df = materialized(
        make_raw_trips(spark, GREEN, {"vendorid": None, "pickup": None})
    )
    for trips_df in (
        make_raw_trips(spark, GREEN),
        null_vendor_df.filter("vendorid > 0"),
        null_vendor_df,
    ):
        append_trips(table, GREEN, trips_df)
    assert read_change_log(table) == {} and table.read().count() == 1


def test_change_is_not_visible_until_logged(spark, table, stopped_at):
    def reload():
        reload_files(table, GREEN, make_raw_trips(spark, GREEN, MARCH), ["a.csv"])

    def is_change_log(table, *_):
        return table.name.endswith(CHANGES_SUFFIX)

    with stopped_at(Table, "append", when=is_change_log):
        reload()
    assert not table.exists()
    append_trips(
        table, GREEN, make_raw_trips(spark, GREEN, {"filename": "a.csv", "vendorid": 2})
    )
    with stopped_at(Table, "append", when=is_change_log):
        reload()
    assert collect_sorted_rows(table.read(), "vendorid") == [(2,)]
    reload()
    assert collect_sorted_rows(table.read(), "vendorid") == [(1,)]
    assert get_logged_months(table) == {"2020-01-01", "2020-03-01"}


def test_empty_file_reload_in_plain_spark_table_logs_only_affected_months(spark, table):
    layout = raw_layout(GREEN, "filename")
    trips_df = layout.completed(make_raw_trips(spark, GREEN, {}, MARCH))
    trips_df.write.partitionBy(*layout.partition_by).saveAsTable(table.sql_name)
    reload_files(table, GREEN, make_raw_trips(spark, GREEN), ["a.csv"])
    assert get_logged_months(table) == {"2020-03-01"} and table.read().count() == 1
