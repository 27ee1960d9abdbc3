import os
from collections import defaultdict
from datetime import date
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake.feeds import YELLOW
from farelake.layout import queries
from farelake.layout.advice import advise_layout
from farelake.layout.days import filter_date_range, write_partitioned_by_day
from farelake.layout.footprint import measure_scan_footprint
from farelake.layout.measure import measure_column_bytes, matching_blocks
from farelake.layout.recluster import recluster
from farelake.layout.schemes import range_partition_id, write_partitioned_by_schemes
from farelake.operators.frames import union_by_name
from farelake.tables.layout import Layout
from farelake.tables.table import Table
from tests.support import make_raw_trips, collect_sorted_rows, count_scanned_rows


@pytest.fixture
def many_files(setting, monkeypatch):
    """Force small writes to produce one file per shuffle partition, as large writes do."""
    monkeypatch.setattr("farelake.tables.layout._MAX_TASK_BYTES", 0)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def assert_clustered(table, key):
    """Assert that files are sorted by `key` and ranges in a partition overlap only at boundaries."""
    ranges_by_partition = defaultdict(list)
    for uri in table.read().inputFiles():
        path = urlparse(uri).path
        values = pq.ParquetFile(path).read([key])[key].to_pylist()
        assert values == sorted(values)
        ranges_by_partition[path.rpartition("/")[0]].append((values[0], values[-1]))
    for key_ranges in ranges_by_partition.values():
        assert all(
            next_min >= prev_max
            for (_, prev_max), (next_min, _) in pairwise(sorted(key_ranges))
        )


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_clustered_files_are_sorted_and_do_not_overlap(
    spark, warehouse, many_files, partition_by
):
    table = warehouse.table("t")
    table.replace(
        spark.range(5000).selectExpr("id % 3 AS part", "hash(id) % 50 AS k"),
        Layout(partition_by, ("k",)),
    )
    assert len(table.read().inputFiles()) >= 8
    assert_clustered(table, "k")


def test_medium_clustered_write_uses_default_parallelism(spark, warehouse):
    table = warehouse.table("t")
    table.replace(
        spark.range(500_000).selectExpr("hash(id) % 3 AS k"), Layout(cluster_by=("k",))
    )
    assert len(table.read().inputFiles()) == spark.sparkContext.defaultParallelism
    assert_clustered(table, "k")


def test_clustered_write_splits_duplicate_rows_across_files(
    spark, warehouse, many_files
):
    skewed_df = spark.range(0, 9000, 1, 16).selectExpr("if(id % 3 = 0, 7, id) AS k")
    stored_df = warehouse.table("t").replace(skewed_df, Layout(cluster_by=("k",)))
    assert (
        stored_df.groupBy("_metadata.file_name").count().agg(F.max("count")).first()[0]
        < 2000
    )


@pytest.mark.parametrize("sources", [1, 2])
def test_skewed_partition_is_written_by_multiple_tasks(
    spark, warehouse, setting, sources
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    ids_df = union_by_name(
        spark.range(500_000, numPartitions=8) for _ in range(sources)
    )
    skewed_df = ids_df.selectExpr(
        "xxhash64(id) AS v", "if(id % 100 = 0, 'cold', 'hot') AS part"
    )
    stored_df = warehouse.table("t").replace(skewed_df, Layout(("part",)))
    assert sum("part=hot" in path for path in stored_df.inputFiles()) > 1


def test_layout_rejects_more_than_four_clustering_columns():
    with pytest.raises(ValueError, match="at most 4"):
        Layout(cluster_by=tuple("abcde"))


def test_date_range_filter_prunes_partitions(spark, warehouse):
    pickup_times = [
        "2019-05-31 23:59:59",
        "2019-06-01 00:00:00",
        "2019-06-30 23:59:59",
        "2019-07-01 00:00:00",
        None,
    ]
    trips_df = make_raw_trips(
        spark, YELLOW, *[{"pickup": pickup} for pickup in pickup_times]
    )
    stored_df = write_partitioned_by_day(
        warehouse.table("t"), trips_df, YELLOW.pickup_time
    )
    june_range = (YELLOW.pickup_time, date(2019, 6, 1), date(2019, 6, 30))
    assert (
        count_scanned_rows(filter_date_range(stored_df, *june_range))
        == filter_date_range(trips_df, *june_range).count()
        == 2
    )
    file_sizes = [
        os.path.getsize(urlparse(uri).path)
        for uri in stored_df.inputFiles()
        if "=2019-06" in uri
    ]
    assert collect_sorted_rows(
        measure_scan_footprint(filter_date_range(stored_df, *june_range), 3)
    ) == [(2, 48, 2, sum(file_sizes))]


def test_scan_metrics_count_only_blocks_with_matching_rows(spark, tmp_path):
    spark.range(0, 400, 2, numPartitions=4).write.parquet(f"{tmp_path}/even")
    df = spark.read.parquet(f"{tmp_path}/even")
    key = F.col("id")
    last_file_size = os.path.getsize(urlparse(max(df.inputFiles())).path)
    assert collect_sorted_rows(matching_blocks(df, key > 390)) == [
        (1, 1, 50, last_file_size)
    ]
    assert collect_sorted_rows(matching_blocks(df, key == 51)) == [(0, 0, 0, 0)]
    assert measure_column_bytes(df.filter(key == 51), ["id"]) == 0


def test_column_pruning_and_clustering_reduce_bytes_read(spark, warehouse):
    ids_df = spark.range(400_000)
    source_df = ids_df.selectExpr(
        "id % 4 AS k", "xxhash64(id) AS a", "xxhash64(-id) AS b"
    )
    unclustered_df = warehouse.table("plain").replace(source_df)
    clustered_layout = Layout(cluster_by=("k",), rows_per_file=20_000)
    clustered_df = warehouse.table("clustered").replace(source_df, clustered_layout)
    one_column_bytes, two_column_bytes, clustered_bytes = (
        measure_column_bytes(df.filter("k = 1"), columns)
        for df, columns in [
            (unclustered_df, "ka"),
            (unclustered_df, "kab"),
            (clustered_df, "ka"),
        ]
    )
    assert two_column_bytes / one_column_bytes == pytest.approx(2, rel=0.1)
    assert clustered_bytes < one_column_bytes / 2


def test_scheme_exceeding_max_partitions_is_skipped(warehouse, frame):
    df = frame("k bigint", *[(k,) for k in (-1, 0, 29, 30, 60, None)])
    schemes = {
        "range": range_partition_id("k", 0, 60, 30),
        "value": F.col("k").cast("string"),
    }
    report_df = write_partitioned_by_schemes(
        warehouse, "t", df, schemes, max_partitions=4
    )
    assert collect_sorted_rows(
        report_df.filter("written"), "partition_id", "total_rows"
    ) == [
        (None, 1),
        ("0", 2),
        ("30", 1),
        ("outside", 2),
    ]
    assert warehouse.names() == ["t_by_range"]


def test_recluster_rewrites_only_partitions_with_overlapping_files(
    spark, warehouse, many_files, stopped_at
):
    table = warehouse.table("t")
    for num_partitions in (3, 2):
        batch_df = spark.range(600).selectExpr(
            f"nullif(id % {num_partitions}, 0) AS part", "hash(id) % 50 AS k"
        )
        table.append(batch_df, Layout(("part",), ("k",)))
    rows_before = collect_sorted_rows(table.read())
    files_before = set(table.read().inputFiles())

    with stopped_at(Table, "_publish"):
        recluster(table)
    assert collect_sorted_rows(recluster(table)) == [
        (None, 2, True),
        (1, 2, True),
        (2, 1, False),
    ]
    assert collect_sorted_rows(table.read()) == rows_before
    assert_clustered(table, "k")
    assert files_before & set(table.read().inputFiles()) == {
        path for path in files_before if "part=2" in path
    }
    assert recluster(table).filter("rewritten").isEmpty()


def test_layout_advice_depends_on_projected_size(spark):
    advice_df = advise_layout(
        spark.range(8), {"halves": F.col("id") % 2}, 1 << 20, (127, 128, 256)
    )
    assert collect_sorted_rows(advice_df, "growth", "advice") == [
        (127, "neither"),
        (128, "cluster"),
        (256, "partition"),
    ]
    assert advise_layout(spark.range(0), {"id": F.col("id")}, 8).isEmpty()


def test_layout_affects_rows_scanned_but_not_query_results(spark, data_dir):
    metrics = {
        (row.layout, row.request): row
        for row in queries.compare_layout_reads(spark, data_dir).collect()
    }
    assert len({(row.request, row.trips, row.vendors) for row in metrics.values()}) == 3
    baseline, pruned = (
        metrics[layout, "vendors_in_month"] for layout in ("plain", "partitioned")
    )
    assert pruned.block_rows == pruned.trips < baseline.block_rows / 15
