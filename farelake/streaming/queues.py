"""Streaming ingestion of queued events, ride documents, payment updates and trips.

None of these streams uses a watermark, because late rows must not be dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.analytics.zones import build_zone_labels
from farelake.changes.merge import upsert
from farelake.changes.payments import merge_payments
from farelake.feeds import Feed
from farelake.functions.money import exact_sum
from farelake.functions.times import day_of
from farelake.nested.loader import load_documents
from farelake.nested.normalize import DocumentType
from farelake.operators.joins import broadcast_if_small
from farelake.session import cached, temporary_setting
from farelake.streaming.batches import StreamConfig, start_batch_load_stream
from farelake.tables.layout import Layout
from farelake.tables.loads import APPEND
from farelake.tables.warehouse import Warehouse

EVENT_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, "
    "event_type string, value double, props string"
)
DELIVERY_SCHEMA = "delivery_id bigint, doc_text string"

DAILY_REVENUE_TABLE = "daily_zone_takings"


def stream_events_to_lake(
    events: DataFrame, lake_path: str, config: StreamConfig, files_per_day: int = 2
) -> StreamingQuery:
    """Append events to the data lake, partitioned by event day.

    Each micro-batch writes at most `files_per_day` files per day, each in a separate task;
    increase it when a single day dominates a batch. The output is exactly-once because Spark's
    file sink logs the files of each committed batch, and readers see only those files.
    """
    salt = F.pmod(F.xxhash64(*events.columns), F.lit(files_per_day))
    partitioned_df = events.withColumn("event_day", day_of("ts")).repartition(
        "event_day", salt
    )
    return config.apply(partitioned_df.writeStream.partitionBy("event_day")).start(
        lake_path, "parquet"
    )


def normalize_documents(
    deliveries: DataFrame,
    document_type: DocumentType,
    warehouse: Warehouse,
    config: StreamConfig,
) -> StreamingQuery:
    """Append each micro-batch of documents to the root, child and reject tables.

    Each batch is one load with deterministic row ids, so replaying it after a failure between
    table writes leaves no orphaned or duplicate rows.
    """

    def load_batch(warehouse: Warehouse, batch_df: DataFrame, load_id: str) -> None:
        load_documents(warehouse, batch_df, document_type, APPEND, load_id)

    return start_batch_load_stream(deliveries, warehouse, config, load_batch)


def upsert_payment_updates(
    updates: DataFrame, warehouse: Warehouse, config: StreamConfig
) -> StreamingQuery:
    """Upsert the latest update per payment, handling late, duplicate and out-of-order updates."""
    return start_batch_load_stream(
        updates, warehouse, config, partial(merge_payments, batch_wins=False)
    )


def stream_daily_revenue(
    feed: Feed,
    trips: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    config: StreamConfig,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Maintain running totals per pickup day and zone label in the `daily_zone_takings` table.

    The state store holds one entry per day and zone, regardless of trip volume. Each batch
    emits the new totals of the entries it updated, so the writes are idempotent. Every batch
    commits all `state_partitions`, whose number is fixed when the stream first starts.
    """
    zone_labels = build_zone_labels(zones, "pickup_loc").withColumnRenamed(
        "locationid", "pulocationid"
    )
    totals = (
        trips.filter(F.col(feed.pickup_time).isNotNull())
        .join(broadcast_if_small(zone_labels), "pulocationid")
        .groupBy(day_of(feed.pickup_time).alias("pickup_day"), "pickup_loc")
        .agg(
            F.count("*").alias("trips"),
            exact_sum("total_amount").alias("sum_total_amount"),
        )
    )
    with temporary_setting(
        warehouse.spark, "spark.sql.shuffle.partitions", str(state_partitions)
    ):
        return start_batch_load_stream(
            totals, warehouse, config, _upsert_daily_revenue, output_mode="update"
        )


def read_daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Read the stored running totals per pickup day and zone."""
    return warehouse.read(DAILY_REVENUE_TABLE).drop("pickup_year")


def _upsert_daily_revenue(
    warehouse: Warehouse, changed: DataFrame, load_id: str
) -> None:
    with cached(changed.withColumn("pickup_year", F.year("pickup_day"))) as totals:
        merge_keys = ["pickup_year", "pickup_day", "pickup_loc"]
        upsert(
            warehouse.table(DAILY_REVENUE_TABLE),
            totals,
            merge_keys,
            layout=Layout(("pickup_year",)),
        )
