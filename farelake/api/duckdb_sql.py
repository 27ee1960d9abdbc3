"""DuckDB reference queries for the API loads, used by tests to validate the Spark results."""

from farelake.api.rides import RIDE_COLUMNS, RIDE_FIELDS
from farelake.functions.duckdb_sql import to_exact_decimal, json_field
from farelake.nested.duckdb_sql import SCALAR_CTES

_TYPED_FIELDS = ", ".join(
    f"{json_field('ride', f'$.{field}', data_type)} AS {column}"
    for (field, data_type), column in zip(
        RIDE_FIELDS.items(), RIDE_COLUMNS, strict=True
    )
)

# HTTP 200 responses. `items` is set only when the body is a JSON array containing only objects.
_SUCCESSFUL_RESPONSES_CTE = """
successes AS (
    SELECT *, if(json_valid(body_text), body_text, 'null') AS body,
           CASE WHEN json_type(body) = 'ARRAY'
                 AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
                THEN json_extract(body, '$[*]') END AS items
    FROM api_responses WHERE http_status = 200
)"""

# CTEs for where pagination ended in each listing (`stops`) and the rides read before it (`rides`).
LISTED_RIDES_CTES = f"""
{_SUCCESSFUL_RESPONSES_CTE}, pages AS (
    SELECT DISTINCT ON (feed_id, poll_no, page_no) feed_id, poll_no, page_no, response_id, items
    FROM successes ORDER BY response_id
), unbroken AS (
    SELECT * FROM pages WHERE len(items) > 0 AND page_no >= 1
    QUALIFY page_no = row_number() OVER (PARTITION BY feed_id, poll_no ORDER BY page_no)
), asked AS (
    SELECT DISTINCT feed_id, poll_no, page_no, true AS answered FROM api_responses
), stops AS (
    SELECT feed_id, poll_no, page_no AS stop_page,
           CASE WHEN answered IS NULL THEN 'no_answer' WHEN response_id IS NULL THEN 'error_status'
                WHEN len(items) = 0 THEN 'empty_page' ELSE 'bad_body' END AS stop_reason,
           record_count
    FROM (
        SELECT feed_id, poll_no, CAST(count(items) + 1 AS INT) AS page_no,
               CAST(coalesce(sum(len(items)), 0) AS BIGINT) AS record_count
        FROM asked LEFT JOIN unbroken USING (feed_id, poll_no, page_no) GROUP BY feed_id, poll_no
    )
    LEFT JOIN asked USING (feed_id, poll_no, page_no)
    LEFT JOIN pages USING (feed_id, poll_no, page_no)
), rides AS (
    SELECT feed_id, poll_no, page_no, item_no, {_TYPED_FIELDS}
    FROM (
        SELECT feed_id, poll_no, page_no, unnest(items) AS ride,
               CAST(generate_subscripts(items, 1) - 1 AS INT) AS item_no
        FROM unbroken
    )
), current_rides AS (
    SELECT * FROM rides SEMI JOIN (
        SELECT feed_id, max(poll_no) AS poll_no FROM stops WHERE stop_reason = 'empty_page'
        GROUP BY feed_id
    ) USING (feed_id, poll_no)
)"""

_INITIAL_WATERMARK = "TIMESTAMPTZ '2009-06-15 00:00:00+00'"

_LOAD_STATUS_CTES = f"""
{LISTED_RIDES_CTES}, offered AS (
    SELECT * FROM rides
    SEMI JOIN (SELECT * FROM stops WHERE stop_reason = 'empty_page') USING (feed_id, poll_no)
), marks AS (
    SELECT feed_id, poll_no, stop_reason,
           greatest({_INITIAL_WATERMARK}, max(newest) OVER (
               polls ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark_before,
           greatest({_INITIAL_WATERMARK}, max(newest) OVER polls) AS mark_after
    FROM (
        SELECT feed_id, poll_no, stop_reason, max(trip_dropoff_date_time) AS newest
        FROM stops LEFT JOIN offered USING (feed_id, poll_no) GROUP BY ALL
    )
    WINDOW polls AS (PARTITION BY feed_id ORDER BY poll_no)
), verdicts AS (
    SELECT offered.*,
           CASE WHEN trip_dropoff_date_time IS NULL THEN 'no_cursor'
                WHEN trip_dropoff_date_time < mark_before THEN 'old'
                WHEN poll_no > min(poll_no) OVER (PARTITION BY feed_id, {", ".join(RIDE_COLUMNS)})
                THEN 'seen' ELSE 'loaded' END AS verdict
    FROM offered JOIN marks USING (feed_id, poll_no)
)"""

API_LOAD_REPLACE_SQL = f"WITH {LISTED_RIDES_CTES} SELECT * FROM current_rides"

API_LOAD_TABLE_FORMAT_SQL = API_LOAD_REPLACE_SQL

API_LOAD_INCREMENTAL_SQL = f"""
WITH {_LOAD_STATUS_CTES} SELECT * EXCLUDE (verdict) FROM verdicts WHERE verdict = 'loaded'"""

API_LOAD_LOG_SQL = f"""
WITH {_LOAD_STATUS_CTES}
SELECT feed_id, poll_no,
       CASE WHEN stop_reason <> 'empty_page' THEN 'failed'
            WHEN bool_or(verdict = 'loaded') THEN 'loaded' ELSE 'nothing_new' END AS load_status,
       count(verdict) AS fetched_rows, count(*) FILTER (verdict = 'loaded') AS loaded_rows,
       count(*) FILTER (verdict = 'old') AS old_rows,
       count(*) FILTER (verdict = 'seen') AS seen_rows,
       count(*) FILTER (verdict = 'no_cursor') AS no_cursor_rows,
       min(trip_dropoff_date_time) FILTER (verdict = 'loaded') AS first_loaded, mark_after
FROM marks LEFT JOIN verdicts USING (feed_id, poll_no)
GROUP BY feed_id, poll_no, stop_reason, mark_after"""

API_LOAD_TO_LAKE_SQL = f"""
WITH {LISTED_RIDES_CTES}
SELECT unnest(['parquet', 'csv', 'jsonl']) AS file_format, *
FROM (
    SELECT vendor_name, payment_type, count(*) AS rides, sum({to_exact_decimal("total_amt")}) AS total_amt,
           min(trip_dropoff_date_time) AS first_dropoff, max(trip_dropoff_date_time) AS last_dropoff
    FROM current_rides GROUP BY ALL
)"""

API_LOAD_INFERRED_SQL = f"""
WITH RECURSIVE {LISTED_RIDES_CTES}, documents AS (
    SELECT row_number() OVER () AS delivery_id, *
    FROM (
        SELECT poll_no AS batch_no, unnest(items) AS doc
        FROM unbroken SEMI JOIN current_rides USING (feed_id, poll_no)
    )
), {SCALAR_CTES}
SELECT column_name, min(batch_no) AS first_poll, count(DISTINCT delivery_id) AS filled_rows,
       (SELECT count(*) FROM documents) - filled_rows AS null_rows
FROM scalars WHERE column_name IS NOT NULL GROUP BY column_name"""

API_LISTING_STATUS_SQL = f"WITH {LISTED_RIDES_CTES} SELECT * FROM stops"

API_FOLLOW_TOKENS_SQL = """
WITH RECURSIVE answers AS (
    SELECT DISTINCT ON (feed_id, poll_no, page_token)
           feed_id, poll_no, page_token, next_token, response_id
    FROM api_responses WHERE http_status = 200 ORDER BY response_id
), walk AS (
    SELECT feed_id, poll_no, response_id, next_token, [response_id] AS visited
    FROM answers WHERE page_token IS NULL
    UNION ALL
    SELECT a.feed_id, a.poll_no, a.response_id, a.next_token, list_append(visited, a.response_id)
    FROM walk w JOIN answers a
      ON a.feed_id = w.feed_id AND a.poll_no = w.poll_no AND a.page_token = w.next_token
    WHERE NOT list_contains(visited, a.response_id)
)
SELECT w.feed_id, w.poll_no, CAST(len(visited) AS INT) AS step_no, w.response_id,
       CASE WHEN w.next_token IS NULL THEN 'end' WHEN a.response_id IS NULL THEN 'dangling'
            WHEN list_contains(visited, a.response_id) THEN 'loop' END AS end_reason
FROM walk w LEFT JOIN answers a
  ON a.feed_id = w.feed_id AND a.poll_no = w.poll_no AND a.page_token = w.next_token"""

API_LOAD_BY_TOKEN_SQL = f"""
WITH RECURSIVE {_SUCCESSFUL_RESPONSES_CTE}, tried AS (
    SELECT *, coalesce(http_status = 429 OR http_status BETWEEN 500 AND 599, true) AS again,
           row_number() OVER (PARTITION BY feed_id, poll_no, page_token ORDER BY response_id) AS n
    FROM api_responses QUALIFY n <= 3
), answers AS (
    SELECT DISTINCT ON (feed_id, poll_no, page_token)
           feed_id, poll_no, page_token, next_token, response_id, n, http_status,
           items IS NOT NULL AS accepted
    FROM tried LEFT JOIN (SELECT response_id, items FROM successes) USING (response_id)
    ORDER BY again, if(again, -n, n)
), walk AS (
    SELECT *, [page_token] AS asked FROM answers WHERE page_token IS NULL
    UNION ALL
    SELECT a.*, list_append(asked, a.page_token)
    FROM walk w JOIN answers a
      ON a.feed_id = w.feed_id AND a.poll_no = w.poll_no AND a.page_token = w.next_token
    WHERE w.accepted AND NOT list_contains(asked, a.page_token)
), ends AS (
    SELECT feed_id, poll_no,
           coalesce(arg_max(CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
               WHEN NOT accepted THEN 'bad_body' WHEN next_token IS NULL THEN 'end'
               WHEN list_contains(asked, next_token) THEN 'loop' ELSE 'failed' END, len(asked)),
               'failed') AS end_reason,
           CAST(coalesce(sum(n), 0) AS BIGINT) AS attempts, count(*) FILTER (accepted) AS page_count
    FROM (SELECT DISTINCT feed_id, poll_no FROM api_responses)
    LEFT JOIN walk USING (feed_id, poll_no) GROUP BY ALL
), stored AS (
    SELECT feed_id, poll_no, unnest(items) AS ride
    FROM successes SEMI JOIN walk USING (response_id)
    SEMI JOIN (FROM ends WHERE end_reason = 'end') USING (feed_id, poll_no)
)
SELECT ends.*, count(ride) AS stored_rows,
       sum({to_exact_decimal(json_field("ride", "$.Total_Amt", "double"))}) AS total_amt
FROM ends LEFT JOIN stored USING (feed_id, poll_no) GROUP BY ALL"""

FETCH_WITH_RETRIES_SQL = """
WITH tried AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, poll_no, page_no ORDER BY response_id) AS n,
           coalesce(http_status = 429 OR http_status BETWEEN 500 AND 599, true) AS again
    FROM api_responses QUALIFY n <= 3
)
SELECT DISTINCT ON (feed_id, poll_no, page_no)
       feed_id, poll_no, page_no, CAST(n AS INT) AS attempts, http_status AS last_status,
       CASE WHEN http_status = 200 THEN 'ok' WHEN again THEN 'gave_up' ELSE 'refused' END
           AS outcome,
       CAST(coalesce(sum(greatest(retry_after, 0)) OVER (
           PARTITION BY feed_id, poll_no, page_no ORDER BY n
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS wait_seconds,
       if(http_status = 200, body_text, NULL) AS body_text
FROM tried ORDER BY again, if(again, -n, n)"""

RUN_RESOURCE_PER_PARAMETER_SQL = f"""
WITH {_SUCCESSFUL_RESPONSES_CTE}
SELECT response_id, item_no, {json_field("ride", "$.vendor_name", "string")} AS vendor_name,
       {json_field("ride", "$.Payment_Type", "string")} AS payment_type,
       {json_field("ride", "$.Total_Amt", "double")} AS total_amt
FROM (
    SELECT response_id, CAST(generate_subscripts(items, 1) - 1 AS INT) AS item_no,
           unnest(items) AS ride
    FROM successes
)"""
