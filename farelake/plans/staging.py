"""The staging model: one clean, typed row per vendor and pickup time, in a schema all feeds share."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import Feed
from farelake.functions.macros import PAYMENT_LABELS, decode, safe_int, surrogate_key
from farelake.functions.money import EXACT_DECIMAL
from farelake.functions.times import month_of
from farelake.tables.warehouse import Warehouse

TEST_RUN_ROWS = 100

MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

# Deduplication keeps the first row in ascending order of these columns; other columns break ties.
DEDUP_ORDER = ("pulocationid", "dolocationid", "trip_distance", "fare_amount")

# A trip key with about this many rows would overload the single task that receives them.
HOT_KEY_THRESHOLD = 100_000
_SAMPLE_FRACTION = 0.001

_RANGE_COLUMN = "_range"
_MIN_RANGE_ROWS = 20_000
_TARGET_RANGE_ROWS = 100_000

# Sentinel for a null pickup time. Months are keyed by their first epoch day, which is never -1.
_NULL_MONTH = -1


def stage_trips(feed: Feed, raw_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate raw trips and cast them to the staging schema.

    `within` names columns whose values are identical across all duplicates of a trip. A DataFrame
    already partitioned by them is not shuffled again.
    """
    return raw_df.sparkSession.sql(
        _staging_query(feed, "{raw}", dict(raw_df.dtypes), within), raw=raw_df
    )


def stage_trips_by_time(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the rows of `stage_trips` range-partitioned by pickup month, ready to write by month.

    The partitioning also co-locates duplicates, so one shuffle serves deduplication and the write.
    Hot keys, detected by sampling, use plain `stage_trips`, which deduplicates them map-side first.
    The key scan that detects them also sizes the ranges, whereas `repartitionByRange` would need
    an extra scan of every column, or two when file sizes are skewed.
    """
    valid_df = raw_df.filter("vendorid IS NOT NULL")
    trip_hash = F.xxhash64(feed.pickup_time, "vendorid")
    month = F.coalesce(F.unix_date(month_of(feed.pickup_time)), F.lit(_NULL_MONTH))
    hot_keys, month_counts = _estimate_key_distribution(valid_df, month, trip_hash)
    is_hot_key = trip_hash.isin(hot_keys)
    partitioned_df = _repartition_by_month_range(
        valid_df.filter(~is_hot_key), month, trip_hash, month_counts
    )
    staged_hot_keys_df = stage_trips(feed, valid_df.filter(is_hot_key))
    return stage_trips(feed, partitioned_df, within=[_RANGE_COLUMN]).union(
        staged_hot_keys_df
    )


def create_staging_view(
    feed: Feed,
    sources: Warehouse,
    target: Warehouse,
    *,
    is_test_run: bool = False,
    test_rows: int = TEST_RUN_ROWS,
) -> DataFrame:
    """Create or replace the feed's staging view over its raw table, and return the view.

    A test run limits the view to `test_rows` arbitrary trips to keep downstream runs cheap.
    """
    raw_types = dict(sources.read(feed.table).dtypes)
    query = _staging_query(feed, sources.sql_name(feed.table), raw_types)
    limit_clause = f" LIMIT {int(test_rows)}" if is_test_run else ""
    return target.create_view(feed.staging_model, query + limit_clause)


def _estimate_key_distribution(
    trips_df: DataFrame, month: Column, trip_hash: Column
) -> tuple[list[int], dict[int, int]]:
    """Return the hot keys and the estimated count of other rows per month, in calendar order."""
    sampled_hash = F.when(F.rand(seed=0) < _SAMPLE_FRACTION, trip_hash)
    keys_df = trips_df.select(month.alias("month"), sampled_hash.alias("trip"))
    is_unsampled_or_hot = F.col("trip").isNull() | (
        F.col("count") >= HOT_KEY_THRESHOLD * _SAMPLE_FRACTION
    )
    hot_keys = []
    month_counts = Counter({_NULL_MONTH: 0})
    for row in (
        keys_df.groupBy("month", "trip").count().filter(is_unsampled_or_hot).collect()
    ):
        if row.trip is None:
            month_counts[row.month] += row["count"]
        else:
            hot_keys.append(row.trip)
            month_counts[row.month] -= (
                round(row["count"] / _SAMPLE_FRACTION) - row["count"]
            )
    return hot_keys, {
        first_day: max(count, 1) for first_day, count in sorted(month_counts.items())
    }


def _repartition_by_month_range(
    trips_df: DataFrame,
    month: Column,
    trip_hash: Column,
    month_counts: Mapping[int, int],
) -> DataFrame:
    """Repartition into evenly sized ranges in month order, spreading each month's trips by hash."""

    def lookup_by_month(values: Iterable[int]) -> Column:
        return F.try_element_at(
            F.map_from_arrays(F.lit(list(month_counts)), F.lit(list(values))), month
        )

    *offsets, total_rows = accumulate(month_counts.values(), initial=0)
    num_partitions = _choose_partition_count(trips_df.sparkSession, total_rows)
    # A small month whose rows were all sampled has no count, so it defaults to position 0.
    position = F.coalesce(
        lookup_by_month(offsets)
        + F.pmod(trip_hash, lookup_by_month(month_counts.values())),
        F.lit(0),
    )
    with_range_df = trips_df.withColumn(
        _RANGE_COLUMN, (position * num_partitions / total_rows).cast("int")
    )
    return with_range_df.repartitionById(num_partitions, _RANGE_COLUMN)


def _choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count from the row count and cores, capped at the shuffle partitions."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_RANGE_ROWS + 1
    )
    target_partitions = max(usable_cores, row_count // _TARGET_RANGE_ROWS + 1)
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _staging_query(
    feed: Feed, source: str, raw_types: Mapping[str, str], within: Sequence[str] = ()
) -> str:
    """Build the staging model as SQL, which a persistent view requires.

    The window uses every trip column, so deduplication does not depend on input order. Spark
    also applies `report_no = 1` before the shuffle, which keeps heavily duplicated trips cheap.
    Pickup time comes first in the key because sorts are fastest on a high-cardinality first column.
    """
    dedup_key = (feed.pickup_time, "vendorid")
    tie_breakers = [
        name for name in feed.columns if name not in (*dedup_key, *DEDUP_ORDER)
    ]
    order_by = ", ".join(f"{name} NULLS LAST" for name in (*DEDUP_ORDER, *tie_breakers))
    partition_by = ", ".join((*dedup_key, *within))
    columns = _staged_columns(
        feed, {name.lower(): dtype for name, dtype in raw_types.items()}
    )
    return f"""
        SELECT {", ".join(f"{expr} AS {name}" for name, expr in columns.items())}
        FROM (
            SELECT {", ".join(feed.columns)},
                   row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS report_no
            FROM {source}
            WHERE vendorid IS NOT NULL
        )
        WHERE report_no = 1"""


def _staged_columns(feed: Feed, raw_types: Mapping[str, str]) -> dict[str, str]:
    def cast_bigint(name: str) -> str:
        if name in feed.constants:
            return f"CAST({feed.constants[name]} AS BIGINT)"
        return safe_int(name, raw_types[name])

    def cast_decimal(name: str) -> str:
        return f"CAST({feed.constants.get(name, name)} AS {EXACT_DECIMAL})"

    return {
        "tripid": surrogate_key("vendorid", feed.pickup_time),
        "vendorid": cast_bigint("vendorid"),
        "ratecodeid": cast_bigint("ratecodeid"),
        "pickup_locationid": cast_bigint("pulocationid"),
        "dropoff_locationid": cast_bigint("dolocationid"),
        "pickup_datetime": f"CAST({feed.pickup_time} AS TIMESTAMP_NTZ)",
        "dropoff_datetime": f"CAST({feed.dropoff_time} AS TIMESTAMP_NTZ)",
        "store_and_fwd_flag": "store_and_fwd_flag",
        "passenger_count": cast_bigint("passenger_count"),
        "trip_distance": cast_decimal("trip_distance"),
        "trip_type": cast_bigint("trip_type"),
        **{name: cast_decimal(name) for name in MONEY_COLUMNS},
        "payment_type": f"coalesce({cast_bigint('payment_type')}, 0)",
        "payment_type_description": decode(cast_bigint("payment_type"), PAYMENT_LABELS),
    }
