"""Copy published files to the data lake and build the warehouse from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import FEEDS, Feed
from farelake.ingest.monthly import load_months
from farelake.ingest.months import CSV_EXTENSIONS, file_stem, find_monthly_files
from farelake.plans.build import build_models
from farelake.session import literal_frame, qualify_path, run_concurrently
from farelake.sources.transfer import FileCopier, reachable
from farelake.tables.warehouse import Warehouse

PUBLISHED_EXTENSIONS = (*CSV_EXTENSIONS, ".parquet")


def copy_months(
    spark: SparkSession,
    source: str,
    lake: str,
    services: Sequence[str],
    months: Sequence[str],
    copier: FileCopier | None = None,
) -> DataFrame:
    """Copy each service's monthly files from a directory or URL to `<lake>/<service>/`.

    Returns one status row per service and month, whether or not the file was published.
    """
    source, lake = reachable(spark, source).rstrip("/"), qualify_path(spark, lake)
    copy_requests = [
        (
            service,
            month,
            [
                f"{source}/{file_stem(service, month)}{ext}"
                for ext in PUBLISHED_EXTENSIONS
            ],
            f"{lake}/{service}",
        )
        for service in services
        for month in months
    ]
    schema = "service string, period string, sources array<string>, folder string"
    return (copier or FileCopier()).copy_all(
        literal_frame(spark, copy_requests, schema)
    )


def files_to_warehouse(
    source: str, lookup: DataFrame, sources: Warehouse, target: Warehouse
) -> DataFrame:
    """Load a directory's green and yellow files into raw tables, then build and check the models.

    Returns the check results. Every step is idempotent, so an interrupted run can be retried.
    """

    def load_feed(feed: Feed) -> None:
        files = find_monthly_files(sources.spark, source, feed.service)
        load_months(sources.table(feed.table), feed.service, files)

    run_concurrently(sources.spark, [partial(load_feed, feed) for feed in FEEDS])
    return build_models(target, lookup, source_namespace=sources.namespace)
