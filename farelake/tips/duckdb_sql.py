"""Reference DuckDB SQL for tip feature preprocessing, used by tests to verify Spark's output."""

from farelake.plans.duckdb_sql import models


def _standardize_sql(name: str) -> str:
    value = f"CAST({name} AS DOUBLE)"
    stddev = f"nullif(stddev_pop({value}) OVER (), 0)"
    return f"coalesce(({value} - avg({value}) OVER ()) / {stddev}, 0) AS z_{name}"


TIP_FEATURES_SQL = f"""
WITH {models()}, labelled AS (
    SELECT *, count(*) OVER (PARTITION BY pickup_borough) AS borough_trips,
           count(*) OVER (PARTITION BY service_type) AS service_trips
    FROM facts WHERE payment_type = 1 AND tip_amount IS NOT NULL AND pickup_datetime IS NOT NULL
)
SELECT service_type, vendorid, pickup_datetime, CAST(tip_amount AS DOUBLE) AS tip_amount,
       {_standardize_sql("trip_distance")}, {_standardize_sql("fare_amount")},
       {_standardize_sql("tolls_amount")}, {_standardize_sql("passenger_count")},
       CAST(dense_rank() OVER (ORDER BY borough_trips DESC, pickup_borough) - 1 AS INT)
           AS pickup_borough_index,
       CAST(dense_rank() OVER (ORDER BY service_trips DESC, service_type) - 1 AS INT)
           AS service_type_index
FROM labelled"""
