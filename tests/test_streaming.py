import json
import os
import shutil
from dataclasses import replace
from datetime import date, datetime

import pytest

from farelake.changes.payments import PAYMENT_SCHEMA, read_payments
from farelake.feeds import GREEN, YELLOW
from farelake.sources.archive import BucketedResponses
from farelake.sources.paging import Paginator
from farelake.streaming import queues
from farelake.streaming.batches import StreamConfig, read_queue
from farelake.streaming.files import watch_monthly_files
from farelake.streaming.pages import PageStream
from farelake.tables.loads import list_load_ids
from farelake.tables.table import Table
from tests.support import (
    make_raw_trips,
    recorded,
    collect_sorted_rows,
    write_lines,
    write_month,
)


@pytest.fixture
def progress(tmp_path):
    return StreamConfig(str(tmp_path / "progress"))


@pytest.fixture
def queued(spark, tmp_path):
    """Return a helper that enqueues a DataFrame as one file and streams the queue one file per batch."""

    def enqueue(df):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "queue"))
        return read_queue(spark, str(tmp_path / "queue"), df.schema, files_per_batch=1)

    return enqueue


def test_monthly_files_are_loaded_exactly_once_across_restarts(
    warehouse, tmp_path, progress, stopped_at
):
    landing_dir = tmp_path / "landing zone"

    def run_watcher():
        watch_monthly_files(
            str(landing_dir), warehouse, progress, files_per_batch=2
        ).awaitTermination()

    write_month(landing_dir, GREEN, "2020-02", 1, "bad")
    write_month(landing_dir, YELLOW, "2020-02", 2, ending=".csv.gz")
    with stopped_at(
        Table, "replace_where", when=lambda table, *_: table.name == GREEN.table
    ):
        run_watcher()
    os.utime(write_month(landing_dir, GREEN, "2019-01", 3), (0, 0))
    write_lines(landing_dir / "notes.txt", "not a monthly file")
    run_watcher()
    files_before = warehouse.read(GREEN.table).inputFiles()
    run_watcher()
    assert collect_sorted_rows(warehouse.read(GREEN.table), "total_amount") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(warehouse.read(YELLOW.table), "total_amount") == [(2,)]
    assert set(warehouse.read(GREEN.table).inputFiles()) == set(files_before)


def test_running_watcher_ingests_new_files(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = watch_monthly_files(
        str(landing_dir), warehouse, StreamConfig(str(tmp_path / "p"), "1 second")
    )
    try:
        for expected_count, month in enumerate(["2020-01", "2020-02"], 1):
            shutil.move(write_month(tmp_path, GREEN, month, 1), landing_dir)
            query.processAllAvailable()
            assert warehouse.read(GREEN.table).count() == expected_count
    finally:
        query.stop()


def test_page_stream_resumes_pagination_after_failure(
    spark, warehouse, tmp_path, stopped_at
):
    pages = [[{"Total_Amt": n}] for n in range(1, 7)]
    archive = recorded(spark, {(1, 1): [*pages, []], (2, 1): [pages[0], 500, pages[2]]})
    paginator = replace(archive.pager(), first_window=1)
    stream = PageStream(warehouse, "rides", paginator, str(tmp_path), max_window=2)
    stream.enqueue(archive.listings())

    def is_third_batch(table, *_):
        return table.name == "rides" and len(list_load_ids(table)) == 2

    with stopped_at(Table, "replace_where", when=is_third_batch):
        stream.drain()
    assert warehouse.read("rides").count() == 4
    stream.enqueue(archive.listings())
    stream.drain()
    assert collect_sorted_rows(warehouse.read("rides"), "feed_id", "page_no") == [
        *((1, n) for n in range(1, 7)),
        (2, 1),
    ]
    assert not any(
        load_id.startswith("None")
        for load_id in list_load_ids(warehouse.table("rides"))
    )


def test_page_batches_prune_buckets_and_clean_up_scratch_files(
    spark, warehouse, tmp_path, progress, monkeypatch
):
    archive = recorded(spark, {(feed_id, 1): [[{}], []] for feed_id in range(90)})
    responses = BucketedResponses.of(
        archive, warehouse.table("answers"), bucket_bytes=1000
    )
    batch_buckets = []

    def fetch(requests_df):
        batch_buckets.append(responses.table.layout().partitions_of(requests_df))
        return responses.fetch(requests_df)

    batch_options = {"files_per_batch": 1, "windows_per_file": 30}
    stream = PageStream(
        warehouse, "rides", Paginator(fetch), progress.checkpoint, **batch_options
    )
    stream.enqueue(archive.listings())
    monkeypatch.setattr(
        "farelake.session.shared_folder", lambda _: str(tmp_path / "scratch")
    )
    stream.drain()
    assert warehouse.read("rides").count() == 90
    assert (
        len(batch_buckets) == 3
        and sum(map(len, batch_buckets)) <= len(responses.table.partitions()) + 2
    )
    assert os.listdir(tmp_path / "scratch") == []


def test_event_batch_respects_files_per_day_limit(spark, tmp_path, progress):
    queue_dir = str(tmp_path / "queue")
    lake_dir = str(tmp_path / "lake")
    ts_expr = "timestampadd(DAY, id % 3, TIMESTAMP_NTZ '2024-01-01') AS ts"
    spark.range(600, numPartitions=6).selectExpr(
        "id AS event_id", ts_expr
    ).write.parquet(queue_dir)
    events_df = read_queue(spark, queue_dir, queues.EVENT_SCHEMA)
    queues.stream_events_to_lake(
        events_df, lake_dir, progress, files_per_day=2
    ).awaitTermination()
    assert len(spark.read.parquet(lake_dir).inputFiles()) <= 3 * 2


def test_late_duplicate_and_null_timestamp_events_are_written_to_lake(
    spark, frame, tmp_path, progress, queued
):
    lake_dir = str(tmp_path / "lake")
    for event_time in (datetime(2024, 1, 30, 23, 59), datetime(2001, 1, 1), None):
        events_df = queued(
            frame(queues.EVENT_SCHEMA, *[(1, event_time, None, None, None, "{")] * 2)
        )
        queues.stream_events_to_lake(events_df, lake_dir, progress).awaitTermination()
    daily_counts_df = spark.read.parquet(lake_dir).groupBy("event_day").count()
    assert collect_sorted_rows(daily_counts_df) == [
        (None, 2),
        (date(2001, 1, 1), 2),
        (date(2024, 1, 30), 2),
    ]


def test_late_payment_update_does_not_overwrite_newer_record(
    warehouse, frame, progress, queued
):
    for update_id, hour in [(1, 12), (2, 9), (3, None)]:
        updated_at = hour and datetime(2021, 6, 1, hour)
        updates_df = queued(
            frame(
                PAYMENT_SCHEMA,
                (7, date(2021, 6, update_id), None, None, updated_at, update_id, 1),
            )
        )
        queues.upsert_payment_updates(
            updates_df, warehouse, progress
        ).awaitTermination()
    assert collect_sorted_rows(read_payments(warehouse), "ride_day", "update_id") == [
        (date(2021, 6, 1), 1)
    ]


def test_replayed_batch_does_not_double_count_trips(
    spark, warehouse, zones, progress, queued, stopped_at
):
    def run_stream(trips_df):
        queues.stream_daily_revenue(
            GREEN, trips_df, zones, warehouse, progress
        ).awaitTermination()

    run_stream(
        queued(make_raw_trips(spark, GREEN, {}, {"pickup": None}, {"pulocationid": 99}))
    )
    trips_df = queued(
        make_raw_trips(
            spark, GREEN, {"pickup": "2021-01-01 00:00:00"}, {"pulocationid": 3}
        )
    )
    with stopped_at(Table, "_drop_hidden"):
        run_stream(trips_df)
    run_stream(trips_df)
    assert collect_sorted_rows(queues.read_daily_revenue(warehouse)) == [
        (date(2020, 1, 5), "East | Harbour", 2, 20),
        (date(2021, 1, 1), "East | Harbour", 1, 10),
    ]
