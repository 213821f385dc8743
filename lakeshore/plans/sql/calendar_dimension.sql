-- A calendar row for every day between the first and last activity date.
WITH bounds AS (
    SELECT MIN(d) AS lo, MAX(d) AS hi FROM (
        SELECT order_date AS d FROM (WITH positions AS (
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
) SELECT order_date FROM clean)
        UNION ALL SELECT ingestion_date FROM (WITH first_delivery AS (
    SELECT source_file, MIN(delivered_time) AS first_time FROM review_rows GROUP BY source_file
),
landed AS (
    SELECT r.* FROM review_rows r
    JOIN first_delivery f ON r.source_file = f.source_file AND r.delivered_time = f.first_time
),
typed AS (
    SELECT reviewer_id, store_name, category, store_address,
           CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(latitude AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(longitude AS DOUBLE) END AS longitude,
           TRY_CAST(NULLIF(regexp_replace(rating_count, '[^0-9]', '', 'g'), '') AS BIGINT) AS rating_count,
           review_time, review, rating AS rating_raw,
           CAST(NULLIF(regexp_extract(rating, '[1-5]'), '') AS INTEGER) AS rating,
           source_file, delivered_time,
           CAST(timezone('UTC', delivered_time) AS DATE) AS ingestion_date
    FROM landed
),
tagged AS (
    SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS has_coordinates,
           CASE WHEN coalesce(
               length(trim(reviewer_id)) > 0 AND store_address IS NOT NULL AND rating BETWEEN 1 AND 5
               AND (latitude IS NULL OR latitude BETWEEN -90 AND 90)
               AND (longitude IS NULL OR longitude BETWEEN -180 AND 180), false)
           THEN 'valid' ELSE 'rejected' END AS dq_status
    FROM typed
),
clean AS (SELECT * FROM tagged WHERE dq_status = 'valid') SELECT ingestion_date FROM clean)
        UNION ALL SELECT event_date FROM (WITH first_delivery AS (
    SELECT source_file, MIN(delivered_time) AS first_time FROM traffic_rows GROUP BY source_file
),
landed AS (
    SELECT r.* FROM traffic_rows r
    JOIN first_delivery f ON r.source_file = f.source_file AND r.delivered_time = f.first_time
),
typed AS (
    SELECT "timestamp" AS timestamp_raw,
           try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS event_time,
           CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS event_date,
           road_segment_id,
           CASE WHEN regexp_full_match(vehicle_count, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRUNC(CAST(vehicle_count AS DECIMAL(38,10))) AS INTEGER) END AS vehicle_count,
           CASE WHEN regexp_full_match(hard_braking_events, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRUNC(CAST(hard_braking_events AS DECIMAL(38,10))) AS INTEGER) END AS hard_braking_events,
           CASE WHEN regexp_full_match(rapid_acceleration_events, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRUNC(CAST(rapid_acceleration_events AS DECIMAL(38,10))) AS INTEGER) END AS rapid_acceleration_events,
           CASE WHEN regexp_full_match(anomaly_label, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRUNC(CAST(anomaly_label AS DECIMAL(38,10))) AS INTEGER) END AS anomaly_label,
           CASE WHEN regexp_full_match(gps_latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(gps_latitude AS DOUBLE) END AS gps_latitude,
           CASE WHEN regexp_full_match(gps_longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(gps_longitude AS DOUBLE) END AS gps_longitude,
           CASE WHEN regexp_full_match(distance_to_intersection, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(distance_to_intersection AS DOUBLE) END AS distance_to_intersection,
           CASE WHEN regexp_full_match(average_speed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(average_speed AS DOUBLE) END AS average_speed,
           CASE WHEN regexp_full_match(lane_occupancy_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(lane_occupancy_rate AS DOUBLE) END AS lane_occupancy_rate,
           CASE WHEN regexp_full_match(jam_density_index, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(jam_density_index AS DOUBLE) END AS jam_density_index,
           CASE WHEN regexp_full_match(lane_changes_per_minute, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(lane_changes_per_minute AS DOUBLE) END AS lane_changes_per_minute,
           CASE WHEN regexp_full_match(stop_duration_avg, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(stop_duration_avg AS DOUBLE) END AS stop_duration_avg,
           CASE WHEN regexp_full_match(visibility_range, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(visibility_range AS DOUBLE) END AS visibility_range,
           CASE WHEN regexp_full_match(v2x_packet_loss_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(v2x_packet_loss_rate AS DOUBLE) END AS v2x_packet_loss_rate,
           CASE WHEN regexp_full_match(v2v_beacon_interval_avg, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(v2v_beacon_interval_avg AS DOUBLE) END AS v2v_beacon_interval_avg,
           CASE WHEN regexp_full_match(v2x_message_delay_avg, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(v2x_message_delay_avg AS DOUBLE) END AS v2x_message_delay_avg,
           jam_density_index AS jam_density_t,
           weather_condition, road_surface_status, incident_type, source_file
    FROM landed
),
tagged AS (
    SELECT *,
           CASE WHEN coalesce(
               road_segment_id IS NOT NULL AND event_time IS NOT NULL AND vehicle_count >= 0
               AND average_speed >= 0 AND gps_latitude BETWEEN -90 AND 90
               AND gps_longitude BETWEEN -180 AND 180, false)
           THEN 'valid' ELSE 'rejected' END AS dq_status
    FROM typed
),
clean AS (SELECT * FROM tagged WHERE dq_status = 'valid') SELECT event_date FROM clean)
    )
),
days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM bounds WHERE lo IS NOT NULL
)
SELECT CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_key, calendar_date,
       CAST(year(calendar_date) AS INTEGER) AS year, CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       CAST(month(calendar_date) AS INTEGER) AS month, strftime(calendar_date, '%B') AS month_name,
       CAST(day(calendar_date) AS INTEGER) AS day_of_month, CAST(dayofweek(calendar_date) + 1 AS INTEGER) AS day_of_week,
       strftime(calendar_date, '%A') AS day_name, dayofweek(calendar_date) IN (0, 6) AS is_weekend
FROM days
