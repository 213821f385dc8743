-- Quarantine split of the order messages.
WITH positions AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", value
    FROM order_messages
),
payloads AS (
    SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, decode(value) AS v
    FROM positions
),
docs AS (
    SELECT kafka_partition, kafka_offset,
           coalesce(v IS NOT NULL AND json_valid(v), false) AS is_valid_json,
           CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS j
    FROM payloads
),
texts AS (
    SELECT kafka_partition, kafka_offset, is_valid_json,
           json_extract_string(j, '$.order_id') AS order_id,
           json_extract_string(j, '$.restaurant_id') AS restaurant_id,
           json_extract_string(j, '$.store_id') AS store_id,
           json_extract_string(j, '$.customer_id') AS customer_id,
           json_extract_string(j, '$.traffic_condition') AS traffic_condition,
           json_extract_string(j, '$.weather_condition') AS weather_condition,
           json_extract_string(j, '$.order_value') AS order_value_t,
           json_extract_string(j, '$.delivery_distance') AS delivery_distance_t,
           json_extract_string(j, '$.delivery_delay') AS delivery_delay_t,
           json_extract_string(j, '$.customer_satisfaction') AS customer_satisfaction_t,
           json_extract_string(j, '$.customer_rating') AS customer_rating_t,
           json_extract_string(j, '$.order_time') AS order_time_t,
           json_extract_string(j, '$.event_time') AS event_time_t,
           json_extract_string(j, '$.ingestion_time') AS ingestion_time_t
    FROM docs
),
typed AS (
    SELECT kafka_partition, kafka_offset, is_valid_json,
           order_id, restaurant_id, store_id, customer_id, traffic_condition, weather_condition,
           CASE WHEN regexp_full_match(order_value_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(order_value_t AS DOUBLE) END AS order_value,
           CASE WHEN regexp_full_match(delivery_distance_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(delivery_distance_t AS DOUBLE) END AS delivery_distance,
           CASE WHEN regexp_full_match(delivery_delay_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(delivery_delay_t AS DOUBLE) END AS delivery_delay,
           CASE WHEN regexp_full_match(customer_satisfaction_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(customer_satisfaction_t AS DOUBLE) END AS customer_satisfaction,
           CASE WHEN regexp_full_match(customer_rating_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRUNC(CAST(customer_rating_t AS DECIMAL(38,10))) AS INTEGER) END AS customer_rating,
           order_value_t, delivery_delay_t, customer_satisfaction_t,
           CAST(TRY_CAST(order_time_t AS TIMESTAMP) AS DATE) AS order_date,
           timezone('UTC', TRY_CAST(event_time_t AS TIMESTAMPTZ)) AS event_time,
           timezone('UTC', TRY_CAST(ingestion_time_t AS TIMESTAMPTZ)) AS event_ingestion_time
    FROM texts
),
timed AS (
    SELECT *,
           (epoch(date_trunc('second', event_ingestion_time)) - epoch(date_trunc('second', event_time))) / 3600.0 AS lateness_hours
    FROM typed
),
tagged AS (
    SELECT *, lateness_hours > 0 AS is_late,
           CASE WHEN coalesce(
               length(trim(order_id)) > 0 AND length(trim(store_id)) > 0 AND restaurant_id = store_id
               AND order_value > 0 AND delivery_distance >= 0 AND customer_rating BETWEEN 1 AND 5
               AND order_date IS NOT NULL AND event_time IS NOT NULL AND event_ingestion_time IS NOT NULL
               AND lateness_hours BETWEEN 0 AND 48, false)
           THEN 'valid' ELSE 'rejected' END AS dq_status
    FROM timed
),
clean AS (
    SELECT * FROM tagged WHERE dq_status = 'valid'
)
SELECT kafka_partition, kafka_offset, order_id, store_id, restaurant_id, customer_id, order_value,
       delivery_distance, delivery_delay, customer_rating, customer_satisfaction, order_date, event_time,
       event_ingestion_time, lateness_hours, is_late, dq_status
FROM tagged
