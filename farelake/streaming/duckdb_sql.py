"""DuckDB reference SQL for the page stream's output, used by tests to validate Spark results."""

from farelake.api.duckdb_sql import LISTED_RIDES_CTES
from farelake.functions.duckdb_sql import to_exact_decimal

STREAM_API_TO_LAKE_SQL = f"""
WITH {LISTED_RIDES_CTES}
SELECT feed_id, poll_no, page_no, count(*) AS record_count, sum({to_exact_decimal("total_amt")}) AS total_amt,
       max(trip_dropoff_date_time) AS last_dropoff
FROM rides GROUP BY ALL"""
