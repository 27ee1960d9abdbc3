import gzip
import io
from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from farelake.feeds import GREEN, YELLOW
from farelake.ingest import landing, monthly
from farelake.ingest.captured import build_publication_calendar
from farelake.ingest.months import find_monthly_files, period_range
from farelake.plans import build
from farelake.sources.transfer import FileCopier, read_chunks
from farelake.tables.loads import get_rejects_table
from farelake.tables.table import Table
from farelake.tables.warehouse import Warehouse
from tests.support import (
    collect_sorted_rows,
    count_scanned_rows,
    write_lines,
    write_month,
)


def test_period_range_spans_year_boundary():
    assert period_range("2019-11", "2020-02") == [
        "2019-11",
        "2019-12",
        "2020-01",
        "2020-02",
    ]


def test_overlapping_backfills_do_not_drop_or_duplicate_rows(warehouse, tmp_path):
    write_month(tmp_path, GREEN, "2021-01", 1, 2, "bad")
    write_month(tmp_path, GREEN, "2021-02", 4, ending=".csv.gz")
    write_month(tmp_path, GREEN, "2021-04")
    backfill = partial(monthly.backfill, warehouse, str(tmp_path))
    first_report = backfill(["green", "yellow"], period_range("2021-01", "2021-02"))
    assert collect_sorted_rows(first_report.drop("file_name")) == [
        ("green", "2021-01", "loaded", 2, 1, 3),
        ("green", "2021-02", "loaded", 1, 0, 4),
        ("yellow", "2021-01", "missing", 0, 0, None),
        ("yellow", "2021-02", "missing", 0, 0, None),
    ]
    second_report = backfill(["green"], period_range("2021-02", "2021-04"))
    assert [
        status
        for _, status in collect_sorted_rows(second_report, "period", "load_status")
    ] == [
        "loaded",
        "missing",
        "loaded",
    ]
    assert collect_sorted_rows(warehouse.read(GREEN.table), "total_amount") == [
        (1,),
        (2,),
        (4,),
    ]
    status_df = warehouse.read(monthly.BACKFILL_STATUS)
    assert collect_sorted_rows(status_df.groupBy("service").count()) == [
        ("green", 4),
        ("yellow", 2),
    ]


def test_refresh_after_backfill_scans_one_month_and_propagates_deletes(
    warehouse, zones, tmp_path
):
    months = period_range("2021-01", "2021-03")
    for month in months:
        write_month(tmp_path, GREEN, month, 1, 2)
    monthly.backfill(warehouse, str(tmp_path), ["green", "yellow"], months)
    build.build_models(
        warehouse, zones, source_namespace=warehouse.namespace, checks=()
    )
    february_df = build.filter_trips_by_month(
        GREEN, warehouse.read(GREEN.table), ["2021-02-01"]
    )
    assert count_scanned_rows(february_df) == 2

    write_month(tmp_path, GREEN, "2021-02")
    monthly.backfill(warehouse, str(tmp_path), ["green"], ["2021-02"])
    refreshed_months = build.refresh_models(
        warehouse, source_namespace=warehouse.namespace
    )
    assert (
        refreshed_months == {("Green", "2021-02-01")}
        and build.read_mart(warehouse).count() == 2
    )


def test_publication_calendar_flags_missing_empty_and_late_files(frame):
    published_at = {
        1: datetime(2020, 2, 10),
        2: datetime(2020, 3, 11),
        4: datetime(2021, 1, 1),
    }
    file_times = {
        f"green_tripdata_2020-0{month}.csv": ts for month, ts in published_at.items()
    }
    files_df = frame(
        "file_name string, published_at timestamp_ntz", *file_times.items()
    )
    lines_df = frame(
        "file_name string, line_text string",
        *zip(file_times, ["1", "1", ""], strict=True),
    )
    calendar_df = build_publication_calendar(files_df, lines_df, allowed_days=10)
    assert collect_sorted_rows(calendar_df, "period", "file_status") == [
        ("2020-01", "published"),
        ("2020-02", "late"),
        ("2020-03", "missing"),
        ("2020-04", "empty"),
    ]


def test_copy_months_passes_fully_qualified_paths_to_executors(spark):
    stub_copier = SimpleNamespace(copy_all=lambda requests_df: requests_df.first())
    request = landing.copy_months(
        spark, "/source", "/lake", ["green"], ["2020-01"], stub_copier
    )
    assert request.folder == "file:/lake/green" and request.sources[0].startswith(
        "file:/source/"
    )


def test_reloading_corrected_file_replaces_rows_and_rejects(warehouse, tmp_path):
    table = warehouse.table(GREEN.table)
    for amounts, loaded, rejected in [((1, "bad"), 1, 1), ((1, 2), 2, 0), ((), 0, 0)]:
        write_month(tmp_path, GREEN, "2021-01", *amounts)
        monthly.load_months(
            table, "green", find_monthly_files(warehouse.spark, str(tmp_path), "green")
        )
        assert (table.read().count(), get_rejects_table(table).read().count()) == (
            loaded,
            rejected,
        )


def test_backfill_rejects_multiple_files_for_same_month(warehouse, tmp_path):
    for extension in (".csv", ".csv.gz"):
        write_month(tmp_path, GREEN, "2021-01", 1, ending=extension)
    with pytest.raises(ValueError, match="more than one file"):
        monthly.backfill(warehouse, str(tmp_path), ["green"], ["2021-01"])


def test_staged_load_is_idempotent_and_handles_missing_file(
    warehouse, tmp_path, stopped_at
):
    write_month(tmp_path, GREEN, "2020-03", 1, 1)
    write_month(tmp_path, GREEN, "2020-04", 2)
    load = partial(
        monthly.load_month_via_staging, warehouse, str(tmp_path), GREEN, 2020
    )
    load(3)
    with stopped_at(
        Table, "replace_where", when=lambda table, *_: table.name == GREEN.table
    ):
        load(4)
    for month, staged_count in [(4, 1), (3, 2), (5, 0)]:
        load(month)
        assert (
            warehouse.read(GREEN.table + monthly.STAGING_SUFFIX).count() == staged_count
        )
        assert collect_sorted_rows(warehouse.read(GREEN.table), "total_amount") == [
            (1,),
            (1,),
            (2,),
        ]


def test_undeclared_service_uses_consistent_inferred_schema_across_years(
    spark, warehouse, tmp_path
):
    source = tmp_path / "source"
    write_lines(source / "fhv_tripdata_2019-01.csv", "Base,Zone", "K1,7")
    write_lines(source / "fhv_tripdata_2019-02.csv", "zone,base", "8.0,K2", "cut")
    write_lines(source / "fhv_tripdata_2020-01.csv", "zone,shared", "9,true")
    lake = Warehouse.create(
        spark, f"{warehouse.namespace}_lake", str(tmp_path / "the lake")
    )
    for year in (2019, 2020, 2019):
        report = monthly.convert_years(lake, warehouse, str(source), "fhv", [year])
    assert collect_sorted_rows(report) == [
        ("fhv", "2019-01", 1, 0, None),
        ("fhv", "2019-02", 1, 1, None),
    ]
    assert collect_sorted_rows(
        warehouse.read("fhv_tripdata"), "zone", "base", "shared"
    ) == [
        (7.0, "K1", None),
        (8.0, "K2", None),
        (9.0, None, True),
    ]
    assert (tmp_path / "the lake" / "fhv" / "period=2020-01").is_dir()


def test_files_to_warehouse_builds_mart_after_failed_run(
    spark, warehouse, zones, tmp_path, stopped_at
):
    write_month(tmp_path, YELLOW, "2020-01", 1, 2)
    run_pipeline = partial(
        landing.files_to_warehouse,
        str(tmp_path),
        zones,
        Warehouse.scratch(spark),
        warehouse,
    )
    with stopped_at(Table, "_publish", when=lambda table, _: table.name == build.FACTS):
        run_pipeline()
    assert collect_sorted_rows(run_pipeline(), "check_status") == [("pass",)] * 11
    assert collect_sorted_rows(
        build.read_mart(warehouse), "revenue_monthly_total_amount"
    ) == [(3,)]


def test_copy_months_replaces_partial_file_with_exact_copy(spark, tmp_path):
    source = Path(
        write_month(tmp_path / "source", GREEN, "2020-01", 1, ending=".csv.gz")
    )
    target = tmp_path / "lake" / "green" / source.name
    target.parent.mkdir(parents=True)
    target.write_bytes(source.read_bytes()[:10])
    status_df = landing.copy_months(
        spark,
        str(source.parent),
        str(tmp_path / "lake"),
        ["green"],
        ["2020-01", "2020-02"],
    )
    assert collect_sorted_rows(status_df) == [
        (
            "green",
            "2020-01",
            source.name,
            "copied",
            len(gzip.decompress(source.read_bytes())),
            1,
        ),
        ("green", "2020-02", None, "missing", None, 0),
    ]
    assert [path.read_bytes() for path in target.parent.iterdir()] == [
        source.read_bytes()
    ]


@pytest.mark.parametrize(
    ("faults", "status", "attempts"), [(2, "copied", 3), (3, "failed", 3)]
)
def test_truncated_copy_is_retried(tmp_path, faults, status, attempts):
    source = write_month(tmp_path, GREEN, "2020-01", 1, ending=".csv.gz")
    byte_limits = [30] * faults + [None]

    def read_truncated(path):
        yield b"".join(read_chunks(path))[: byte_limits.pop(0)]

    result = FileCopier(pause_seconds=0, read=read_truncated).copy(
        [source], str(tmp_path / "lake")
    )
    assert (result["copy_status"], result["attempts"]) == (status, attempts)
    assert len(list((tmp_path / "lake").iterdir())) == (status == "copied")


def test_download_falls_back_to_next_url_and_retries_incomplete_response(
    tmp_path, monkeypatch
):
    missing_bytes = [3, 0]

    def fake_urlopen(url, timeout):
        if url.endswith(".gz"):
            raise HTTPError(url, 404, "not found", {}, None)
        response = io.BytesIO(b"id\n1\n")
        response.length = missing_bytes.pop(0)
        return response

    monkeypatch.setattr("farelake.sources.transfer.urlopen", fake_urlopen)
    # Placeholder URLs used only in this test.
    sources = ["https://files.example/a.csv.gz", "https://files.example/a.csv"]
    result = FileCopier(pause_seconds=0).copy(sources, str(tmp_path))
    assert result == {
        "file_name": "a.csv",
        "copy_status": "copied",
        "text_bytes": 5,
        "attempts": 2,
    }
