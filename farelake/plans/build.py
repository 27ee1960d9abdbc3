"""Build the warehouse from its raw tables and refresh it incrementally after later loads."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, GREEN, YELLOW, ZONE_LOOKUP, Feed
from farelake.functions.macros import PAYMENT_LABELS
from farelake.functions.times import month_of, timestamp_ntz_literal
from farelake.layout.days import monthly_layout
from farelake.operators.frames import union_by_name
from farelake.plans.raw import get_changed_months, read_change_log
from farelake.plans.staging import (
    TEST_RUN_ROWS,
    create_staging_view,
    stage_trips_by_time,
)
from farelake.plans.star import (
    MART_COLUMNS,
    build_revenue_mart,
    build_trip_facts,
    build_zone_dimension,
)
from farelake.quality.checks import (
    ERROR,
    MODEL_ROWS,
    PASS,
    WARN,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from farelake.session import literal_frame
from farelake.tables.layout import Layout, Partition
from farelake.tables.loads import get_load_time
from farelake.tables.warehouse import Warehouse

DEFAULT_SOURCE_NAMESPACE = "raw"

ZONES = "dim_zones"
FACTS = "fact_trips"
MART = "monthly_zone_revenue"
CHECK_RESULTS = "check_results"
APPLIED_CHANGES = "applied_changes"

MATERIALIZATIONS = {
    ZONE_LOOKUP: "table",
    GREEN.staging_model: "view",
    YELLOW.staging_model: "view",
    ZONES: "table",
    FACTS: "table",
    MART: "table",
}

MONTH = "pickup_month"
SERVICE_MONTH_LAYOUT = Layout(partition_by=("service_type", MONTH))
# Staging already range-partitions trips by month, so the much wider fact rows are never shuffled.
FACTS_LAYOUT = Layout(SERVICE_MONTH_LAYOUT.partition_by, grouped_input=True)

ACCEPTED_PAYMENT_TYPES = tuple(PAYMENT_LABELS)


def _staging_checks(feed: Feed, dropoff_severity: str) -> list[Check]:
    model = feed.staging_model
    zone_reference = {"parent": ZONE_LOOKUP, "key": "locationid"}
    return [
        Unique(model, "tripid", WARN),
        NotNull(model, "tripid", WARN),
        Relationship(model, "pickup_locationid", WARN, **zone_reference),
        Relationship(model, "dropoff_locationid", dropoff_severity, **zone_reference),
        AcceptedValues(model, "payment_type", WARN, values=ACCEPTED_PAYMENT_TYPES),
    ]


WAREHOUSE_CHECKS = (
    *_staging_checks(GREEN, dropoff_severity=ERROR),
    *_staging_checks(YELLOW, dropoff_severity=WARN),
    NotNull(MART, "revenue_monthly_total_amount", ERROR),
)


def build_models(
    target: Warehouse,
    lookup_df: DataFrame,
    *,
    source_namespace: str = DEFAULT_SOURCE_NAMESPACE,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
    is_test_run: bool = False,
    test_rows: int = TEST_RUN_ROWS,
    count_rows: bool = False,
) -> DataFrame:
    """Build every model in dependency order, then run the checks and return their results.

    Each step fully overwrites its output, so an interrupted build can safely be rerun.
    See `check_models` for `count_rows`.
    """
    sources = Warehouse(target.spark, source_namespace)
    change_logs = {feed: read_change_log(sources.table(feed.table)) for feed in FEEDS}
    staged_dfs = {
        feed: create_staging_view(
            feed, sources, target, is_test_run=is_test_run, test_rows=test_rows
        )
        for feed in FEEDS
    }
    if not is_test_run:
        staged_dfs = {
            feed: stage_trips_by_time(feed, sources.read(feed.table)) for feed in FEEDS
        }
    stored_lookup_df = target.table(ZONE_LOOKUP).replace(lookup_df)
    zones_df = target.table(ZONES).replace(build_zone_dimension(stored_lookup_df))
    facts_df = target.table(FACTS).replace(
        _monthly_facts(staged_dfs, zones_df), FACTS_LAYOUT
    )
    target.table(MART).replace(_monthly_mart(facts_df), SERVICE_MONTH_LAYOUT)
    _mark_applied(target, change_logs)
    return check_models(target, checks, count_rows=count_rows)


def check_models(
    warehouse: Warehouse,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
    *,
    count_rows: bool = False,
) -> DataFrame:
    """Run checks on a built warehouse, write the results to `check_results` and return them.

    With `count_rows`, the returned results also include `model_rows` for `describe_build`.
    """
    models = {model: warehouse.read(model) for model in MATERIALIZATIONS}
    report_df = run_checks(models, checks, count_rows=count_rows)
    results_df = literal_frame(
        warehouse.spark, report_df.collect(), report_df.schema.toDDL()
    )
    warehouse.table(CHECK_RESULTS).replace(results_df.drop(MODEL_ROWS))
    return results_df


def describe_build(
    warehouse: Warehouse, results_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per model with its row count and number of checks in each status.

    Counting a staging view recomputes it over the entire feed. Pass fresh check results produced
    with `count_rows` as `results_df` to reuse their row counts and skip reading those models.
    """
    known_row_counts = {}
    if results_df is not None:
        known_row_counts = dict(
            results_df.select("model", MODEL_ROWS).dropna().collect()
        )

    def get_row_count(model: str) -> DataFrame:
        if model in known_row_counts:
            return literal_frame(
                warehouse.spark,
                [(known_row_counts[model],)],
                "row_count bigint NOT NULL",
            )
        return warehouse.read(model).select(F.count("*").alias("row_count"))

    row_counts_df = union_by_name(
        get_row_count(model).select(
            F.lit(model).alias("model"),
            F.lit(materialization).alias("materialization"),
            "row_count",
        )
        for model, materialization in MATERIALIZATIONS.items()
    )
    status_by_column = {
        "checks_passed": PASS,
        "checks_warned": WARN,
        "checks_failed": ERROR,
    }
    status_counts_df = (
        warehouse.read(CHECK_RESULTS)
        .groupBy("model")
        .agg(
            *[
                F.count_if(F.col("check_status") == status).cast("int").alias(name)
                for name, status in status_by_column.items()
            ]
        )
    )
    return row_counts_df.join(status_counts_df, "model", "left").fillna(
        0, list(status_by_column)
    )


def read_mart(warehouse: Warehouse) -> DataFrame:
    """Read the stored revenue mart in the model's column order."""
    return warehouse.read(MART).select(*MART_COLUMNS)


def refresh_models(
    target: Warehouse,
    loaded_since: datetime | None = None,
    *,
    source_namespace: str = DEFAULT_SOURCE_NAMESPACE,
) -> set[Partition]:
    """Rebuild the fact and mart partitions whose raw trips changed since the last build or refresh.

    Changed months come from the raw tables' change logs. Raw tables written by other tools have
    no change log; for those, pass `loaded_since` to scan all trips for rows loaded since that time.

    Duplicates share a pickup time, so each month can be restaged independently from its existing
    and new raw trips. Returns the (service, month) partitions that were rewritten.
    An interrupted refresh can safely be rerun.
    """
    sources = Warehouse(target.spark, source_namespace)
    change_logs = {feed: read_change_log(sources.table(feed.table)) for feed in FEEDS}
    watermarks = dict(target.read(APPLIED_CHANGES).collect())
    changed_partitions, staged_dfs = set(), {}
    for feed in FEEDS:
        trips_df = sources.read(feed.table)
        pending_ids = [
            change_id
            for change_id, seq_no in change_logs[feed].items()
            if seq_no > watermarks[feed.table]
        ]
        months = get_changed_months(sources.table(feed.table), pending_ids)
        if loaded_since:
            months |= _months_loaded_since(feed, trips_df, loaded_since)
        changed_partitions |= {(feed.label, month) for month in months}
        staged_dfs[feed] = stage_trips_by_time(
            feed, filter_trips_by_month(feed, trips_df, months)
        )

    fact_table = target.table(FACTS)
    fact_table.rewrite(
        _monthly_facts(staged_dfs, target.read(ZONES)), changed_partitions
    )
    refreshed_facts_df = fact_table.read().filter(
        SERVICE_MONTH_LAYOUT.selects(changed_partitions)
    )
    target.table(MART).rewrite(_monthly_mart(refreshed_facts_df), changed_partitions)
    _mark_applied(target, change_logs)
    return changed_partitions


def filter_trips_by_month(
    feed: Feed, raw_df: DataFrame, months: Collection[str | None]
) -> DataFrame:
    """Filter raw trips by pickup month, with partition pruning on month-partitioned tables."""
    layout = monthly_layout(feed.pickup_time)
    with_month_df = (
        raw_df if layout.partition_by[0] in raw_df.columns else layout.completed(raw_df)
    )
    return with_month_df.filter(layout.selects((month,) for month in months))


def _months_loaded_since(
    feed: Feed, raw_df: DataFrame, since: datetime
) -> set[str | None]:
    loaded_df = raw_df.filter(
        get_load_time(raw_df) >= timestamp_ntz_literal(since)
    ).filter("vendorid IS NOT NULL")
    return {
        month for (month,) in monthly_layout(feed.pickup_time).partitions_of(loaded_df)
    }


def _mark_applied(
    target: Warehouse, change_logs: Mapping[Feed, Mapping[str, int]]
) -> None:
    watermarks = [
        (feed.table, max(log.values(), default=-1)) for feed, log in change_logs.items()
    ]
    watermarks_df = literal_frame(
        target.spark, watermarks, "raw_table string, change_no int"
    )
    target.table(APPLIED_CHANGES).replace(watermarks_df)


def _monthly_facts(staged_dfs: dict[Feed, DataFrame], zones_df: DataFrame) -> DataFrame:
    return build_trip_facts(staged_dfs, zones_df).withColumn(
        MONTH, month_of("pickup_datetime")
    )


def _monthly_mart(facts_df: DataFrame) -> DataFrame:
    return build_revenue_mart(facts_df).withColumn(MONTH, month_of("revenue_month"))
