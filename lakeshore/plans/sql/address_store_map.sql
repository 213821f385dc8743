-- Existing and new review-address pairs.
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
),
universe AS (SELECT DISTINCT trim(store_id) AS store_id FROM clean WHERE length(trim(store_id)) > 0),
ranked_stores AS (
    SELECT store_id, row_number() OVER (ORDER BY TRY_CAST(store_id AS BIGINT) IS NULL, TRY_CAST(store_id AS BIGINT), store_id) AS store_rank
    FROM universe
),
r_first AS (SELECT source_file, MIN(delivered_time) AS first_time FROM review_rows GROUP BY source_file),
r_typed AS (
    SELECT r.reviewer_id, r.store_name, r.store_address,
           CASE WHEN regexp_full_match(r.latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(r.latitude AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(r.longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(r.longitude AS DOUBLE) END AS longitude,
           CAST(NULLIF(regexp_extract(r.rating, '[1-5]'), '') AS INTEGER) AS rating
    FROM review_rows r JOIN r_first f ON r.source_file = f.source_file AND r.delivered_time = f.first_time
),
r_clean AS (
    SELECT * FROM r_typed
    WHERE coalesce(length(trim(reviewer_id)) > 0 AND store_address IS NOT NULL AND rating BETWEEN 1 AND 5
          AND (latitude IS NULL OR latitude BETWEEN -90 AND 90) AND (longitude IS NULL OR longitude BETWEEN -180 AND 180), false)
),
profiles AS (
    SELECT store_address, MIN(store_name) AS store_name, MIN(latitude) AS latitude, MIN(longitude) AS longitude
    FROM r_clean WHERE length(trim(store_address)) > 0 GROUP BY store_address
),
new_addresses AS (
    SELECT store_address, row_number() OVER (ORDER BY store_address) AS pair_rank
    FROM profiles WHERE store_address NOT IN (SELECT store_address FROM address_links)
),
free_stores AS (
    SELECT store_id, row_number() OVER (ORDER BY TRY_CAST(store_id AS BIGINT) IS NULL, TRY_CAST(store_id AS BIGINT), store_id) AS pair_rank
    FROM universe WHERE store_id NOT IN (SELECT store_id FROM address_links)
),
address_map AS (
    SELECT store_address, store_id, mapping_method, false AS is_new FROM address_links
    UNION ALL
    SELECT a.store_address, s.store_id, 'generated_persistent_rank', true
    FROM new_addresses a JOIN free_stores s ON a.pair_rank = s.pair_rank
),
t_first AS (SELECT source_file, MIN(delivered_time) AS first_time FROM traffic_rows GROUP BY source_file),
t_typed AS (
    SELECT r.road_segment_id, try_strptime(r."timestamp", '%Y-%m-%d %H:%M:%S') AS event_time,
           CASE WHEN regexp_full_match(r.vehicle_count, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRUNC(CAST(r.vehicle_count AS DECIMAL(38,10))) AS INTEGER) END AS vehicle_count, CASE WHEN regexp_full_match(r.anomaly_label, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRUNC(CAST(r.anomaly_label AS DECIMAL(38,10))) AS INTEGER) END AS anomaly_label,
           CASE WHEN regexp_full_match(r.average_speed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(r.average_speed AS DOUBLE) END AS average_speed, CASE WHEN regexp_full_match(r.jam_density_index, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(r.jam_density_index AS DOUBLE) END AS jam_density_index,
           r.jam_density_index AS jam_density_t,
           CASE WHEN regexp_full_match(r.gps_latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(r.gps_latitude AS DOUBLE) END AS gps_latitude, CASE WHEN regexp_full_match(r.gps_longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(r.gps_longitude AS DOUBLE) END AS gps_longitude
    FROM traffic_rows r JOIN t_first f ON r.source_file = f.source_file AND r.delivered_time = f.first_time
),
t_clean AS (
    SELECT * FROM t_typed
    WHERE coalesce(road_segment_id IS NOT NULL AND event_time IS NOT NULL AND vehicle_count >= 0 AND average_speed >= 0
          AND gps_latitude BETWEEN -90 AND 90 AND gps_longitude BETWEEN -180 AND 180, false)
),
new_segments AS (
    SELECT road_segment_id, row_number() OVER (ORDER BY road_segment_id) AS segment_rank
    FROM (SELECT DISTINCT road_segment_id FROM t_clean)
    WHERE road_segment_id NOT IN (SELECT road_segment_id FROM segment_links)
),
segment_map AS (
    SELECT road_segment_id, store_id, mapping_method, false AS is_new FROM segment_links
    UNION ALL
    SELECT n.road_segment_id, s.store_id, 'generated_persistent_round_robin', true
    FROM new_segments n JOIN ranked_stores s ON s.store_rank = ((n.segment_rank - 1) % (SELECT COUNT(*) FROM universe)) + 1
)
SELECT store_address, store_id, mapping_method, is_new FROM address_map
