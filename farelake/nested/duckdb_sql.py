"""DuckDB reference queries for the nested loads, used by the tests to verify Spark's output.

Load ids and row ids differ between runs, so the queries omit those columns.
"""

from farelake.functions.duckdb_sql import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    to_exact_decimal,
    json_field,
    parse_timestamp,
)

# Shared CTEs: the valid `documents`, and the core columns of `rides` and `passengers`.
RIDE_CTES = f"""
documents AS (
    SELECT delivery_id, batch_no, if(json_valid(doc_text), doc_text, 'null') AS doc
    FROM ride_documents WHERE json_type(doc) = 'OBJECT'
), rides AS (
    SELECT delivery_id, batch_no,
           {json_field("doc", "$.vendor_name", "string")} AS vendor_name,
           {json_field("doc", "$.record_hash", "string")} AS record_hash,
           {json_field("doc", "$.time.pickup", "timestamp")} AS time__pickup,
           {json_field("doc", "$.time.dropoff", "timestamp")} AS time__dropoff,
           {json_field("doc", "$.coordinates.start.lon", "double")} AS coordinates__start__lon,
           {json_field("doc", "$.coordinates.start.lat", "double")} AS coordinates__start__lat,
           {json_field("doc", "$.coordinates.end.lon", "double")} AS coordinates__end__lon,
           {json_field("doc", "$.coordinates.end.lat", "double")} AS coordinates__end__lat
    FROM documents
), passengers AS (
    SELECT *, {json_field("person", "$.name", "string")} AS name,
           {json_field("person", "$.rating", "double")} AS rating
    FROM (
        SELECT delivery_id, CAST(generate_subscripts(people, 1) - 1 AS INT) AS _list_idx,
               unnest(people) AS person
        FROM (SELECT delivery_id, json_extract(doc, '$.passengers[*]') AS people FROM documents)
    )
)"""

NORMALIZE_RIDES_SQL = f"WITH {RIDE_CTES} SELECT * EXCLUDE (batch_no) FROM rides"

NORMALIZE_RIDE_PASSENGERS_SQL = (
    f"WITH {RIDE_CTES} SELECT * EXCLUDE (person) FROM passengers"
)

NORMALIZE_PASSENGER_BAGS_SQL = f"""
WITH {RIDE_CTES}, carried AS (
    SELECT delivery_id, _list_idx AS passenger_idx, json_extract(person, '$.bags[*]') AS bags
    FROM passengers
)
SELECT * EXCLUDE (bag), {json_field("bag", "$.kind", "string")} AS kind,
       {json_field("bag", "$.kg", "double")} AS kg
FROM (
    SELECT delivery_id, passenger_idx, CAST(generate_subscripts(bags, 1) - 1 AS INT) AS _list_idx,
           unnest(bags) AS bag
    FROM carried
)"""

LOAD_RIDES_TO_DESTINATIONS_SQL = f"""
WITH {RIDE_CTES}
SELECT unnest(['warehouse', 'lake', 'database']) AS destination, *
FROM (
    SELECT delivery_id, record_hash, time__pickup, coordinates__start__lon,
           count(_list_idx) AS passenger_rows,
           CAST(coalesce(sum(len(json_extract(person, '$.bags[*]'))), 0) AS BIGINT) AS bag_rows,
           max(name) FILTER (_list_idx = 0) AS first_passenger
    FROM rides LEFT JOIN passengers USING (delivery_id) GROUP BY ALL
)"""

FLATTEN_RIDE_PATHS_SQL = f"""
WITH {RIDE_CTES}
SELECT record_hash, vendor_name, time__pickup AS pickup_time, time__dropoff AS dropoff_time,
       coordinates__start__lon AS start_lon, coordinates__start__lat AS start_lat,
       coordinates__end__lon AS end_lon, coordinates__end__lat AS end_lat
FROM rides"""

INSERT_RIDES_UNIQUE_SQL = f"""
WITH RECURSIVE {RIDE_CTES}, offers AS (
    SELECT batch_no, record_hash, count(*) AS copies FROM rides GROUP BY ALL
), batches AS (
    SELECT row_number() OVER (ORDER BY batch_no) AS turn, batch_no,
           CAST(coalesce(sum(copies), 0) AS BIGINT) AS offered_rows,
           CAST(coalesce(sum(copies) FILTER (record_hash IS NULL), 0) AS BIGINT) AS null_keys,
           count(record_hash) FILTER (copies > 1) AS repeated_keys,
           coalesce(list(record_hash) FILTER (record_hash IS NOT NULL), []) AS hashes
    FROM (SELECT DISTINCT batch_no FROM ride_documents) LEFT JOIN offers USING (batch_no)
    GROUP BY batch_no
), loads AS (
    SELECT 0::BIGINT AS turn, 0::BIGINT AS stored_keys, true AS inserted, []::VARCHAR[] AS kept
    UNION ALL
    SELECT b.turn, len(list_intersect(l.kept, hashes)) AS clashes,
           null_keys + repeated_keys + clashes = 0 AS sound, if(sound, l.kept || hashes, l.kept)
    FROM loads l JOIN batches b ON b.turn = l.turn + 1
)
SELECT batch_no, if(inserted, 'inserted', 'refused') AS outcome, offered_rows, null_keys,
       repeated_keys, stored_keys, len(kept) AS table_rows
FROM batches JOIN loads USING (turn)"""

MERGE_NESTED_RIDES_SQL = f"""
WITH {RIDE_CTES}, winners AS (
    SELECT DISTINCT ON (record_hash) * FROM rides WHERE record_hash IS NOT NULL
    ORDER BY batch_no DESC, delivery_id DESC
)
SELECT record_hash, delivery_id, vendor_name, time__dropoff, _list_idx, name, rating
FROM winners LEFT JOIN passengers USING (delivery_id)"""

_SNAKE_CASE = r"""coalesce(nullif(lower(trim(regexp_replace(regexp_replace(
    member.key, '([a-z0-9])([A-Z])', '\1_\2', 'g'), '[^A-Za-z0-9]+', '_', 'g'
), '_')), ''), 'field')"""

# Every scalar value in each document, with its path and, outside arrays, its column name.
SCALAR_CTES = f"""
nodes AS (
    SELECT delivery_id, batch_no, '' AS route, '' AS flat, CAST(doc AS JSON) AS node FROM documents
    UNION ALL
    SELECT delivery_id, batch_no,
           route || if(json_type(node) = 'ARRAY', '[]', '.' || member.key),
           flat || if(json_type(node) = 'ARRAY', NULL, '__' || {_SNAKE_CASE}),
           member.value
    FROM nodes, json_each(node) member WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), scalars AS (
    SELECT delivery_id, batch_no, route[2:] AS field_path, flat[3:] AS column_name,
           json_type(node) AS kind, {json_field("node", "$", "string")} AS spelled,
           {json_field("node", "$", "double")} AS amount
    FROM nodes WHERE kind NOT IN ('OBJECT', 'ARRAY', 'NULL')
)"""

EVOLVE_RIDE_SCHEMA_SQL = f"""
WITH RECURSIVE {RIDE_CTES}, {SCALAR_CTES}
SELECT column_name, min(batch_no) AS first_batch, count(DISTINCT delivery_id) AS filled_rows,
       (SELECT count(*) FROM documents) - filled_rows AS null_rows
FROM scalars WHERE column_name IS NOT NULL GROUP BY column_name"""

DETECT_JSON_TYPES_SQL = f"""
WITH RECURSIVE {RIDE_CTES}, {SCALAR_CTES}
SELECT field_path,
       CASE count(*)
       WHEN count_if(kind = 'BOOLEAN' OR lower(spelled) IN ('true', 'false')) THEN 'boolean'
       WHEN count_if(amount % 1 = 0 AND abs(amount) < 1e18
                     OR regexp_full_match(spelled, '{INTEGER_PATTERN}')) THEN 'bigint'
       WHEN count_if(amount IS NOT NULL OR regexp_full_match(spelled, '{NUMBER_PATTERN}'))
           THEN 'double'
       WHEN count({parse_timestamp("spelled")}) THEN 'timestamp'
       ELSE 'string' END AS detected_type,
       count(*) AS value_count
FROM scalars GROUP BY field_path"""

SPLIT_MIXED_TYPES_SQL = f"""
WITH {RIDE_CTES}
SELECT delivery_id, _list_idx,
       CASE json_type(person, '$.age') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'other' WHEN 'ARRAY' THEN 'other' ELSE 'number' END AS age_kind,
       {json_field("person", "$.age", "double")} AS age_number,
       {json_field("person", "$.age", "string")} AS age_text,
       if(age_kind = 'boolean', json_extract_string(person, '$.age') = 'true', NULL) AS age_boolean
FROM passengers WHERE json_type(person, '$.age') <> 'NULL'"""

_DATE_AND_TIME = (
    f"({json_field('doc', '$.Booked_At.date', 'string')} || ' ' || "
    f"{json_field('doc', '$.Booked_At.time', 'string')})"
)

ASSEMBLE_BOOKING_TIMES_SQL = f"""
WITH {RIDE_CTES}
SELECT delivery_id,
       CASE WHEN kind = 'OBJECT' THEN 'date_and_time' WHEN kind = 'VARCHAR' THEN 'text'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'unix' ELSE 'none' END AS source_form,
       coalesce(timezone('UTC', {parse_timestamp(_DATE_AND_TIME)}),
                to_timestamp(if(elapsed BETWEEN 0 AND 253402300799, elapsed, NULL)),
                {json_field("doc", "$.Booked_At", "timestamp")}) AS booked_at
FROM (
    SELECT *, json_type(doc, '$.Booked_At') AS kind,
           {json_field("doc", "$.Booked_At", "bigint")} AS elapsed
    FROM documents
)"""

_NESTED_TRIPS = """
       borough, zone, count(*) AS trip_count,
       list({pickup_datetime: lpep_pickup_datetime, dolocationid: dolocationid,
             total_amount: total_amount}
            ORDER BY lpep_pickup_datetime, dolocationid, total_amount) AS trips
FROM green_tripdata LEFT JOIN zone_lookup ON locationid = pulocationid GROUP BY ALL"""

NEST_TRIPS_BY_ZONE_DAY_SQL = f"""
SELECT pulocationid, CAST(lpep_pickup_datetime AS DATE) AS pickup_day, {_NESTED_TRIPS}"""

NEST_TRIPS_BY_ZONE_MINUTE_SQL = f"""
SELECT pulocationid, CAST(lpep_pickup_datetime AS DATE) AS pickup_day,
       CAST(date_diff('minute', pickup_day, lpep_pickup_datetime) AS INT) AS pickup_minute,
       {_NESTED_TRIPS}"""

TAKINGS_FROM_NESTED_TRIPS_SQL = f"""
SELECT borough, CAST(date_trunc('month', lpep_pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS trips, sum({to_exact_decimal("total_amount")}) AS takings
FROM green_tripdata LEFT JOIN zone_lookup ON locationid = pulocationid GROUP BY ALL"""
