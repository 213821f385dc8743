-- Landed values per typed traffic column that fail to parse.
WITH first_delivery AS (
    SELECT source_file, MIN(delivered_time) AS first_time FROM traffic_rows GROUP BY source_file
),
landed AS (
    SELECT r.* FROM traffic_rows r
    JOIN first_delivery f ON r.source_file = f.source_file AND r.delivered_time = f.first_time
)
SELECT 'timestamp' AS column_name, 'timestamp' AS target_type, CAST(COUNT("timestamp") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "timestamp" IS NOT NULL AND (try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'vehicle_count' AS column_name, 'int' AS target_type, CAST(COUNT("vehicle_count") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "vehicle_count" IS NOT NULL AND (CASE WHEN regexp_full_match(vehicle_count, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRUNC(CAST(vehicle_count AS DECIMAL(38,10))) AS INTEGER) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'hard_braking_events' AS column_name, 'int' AS target_type, CAST(COUNT("hard_braking_events") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "hard_braking_events" IS NOT NULL AND (CASE WHEN regexp_full_match(hard_braking_events, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRUNC(CAST(hard_braking_events AS DECIMAL(38,10))) AS INTEGER) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'rapid_acceleration_events' AS column_name, 'int' AS target_type, CAST(COUNT("rapid_acceleration_events") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "rapid_acceleration_events" IS NOT NULL AND (CASE WHEN regexp_full_match(rapid_acceleration_events, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRUNC(CAST(rapid_acceleration_events AS DECIMAL(38,10))) AS INTEGER) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'anomaly_label' AS column_name, 'int' AS target_type, CAST(COUNT("anomaly_label") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "anomaly_label" IS NOT NULL AND (CASE WHEN regexp_full_match(anomaly_label, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRUNC(CAST(anomaly_label AS DECIMAL(38,10))) AS INTEGER) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'gps_latitude' AS column_name, 'double' AS target_type, CAST(COUNT("gps_latitude") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "gps_latitude" IS NOT NULL AND (CASE WHEN regexp_full_match(gps_latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(gps_latitude AS DOUBLE) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'gps_longitude' AS column_name, 'double' AS target_type, CAST(COUNT("gps_longitude") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "gps_longitude" IS NOT NULL AND (CASE WHEN regexp_full_match(gps_longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(gps_longitude AS DOUBLE) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'distance_to_intersection' AS column_name, 'double' AS target_type, CAST(COUNT("distance_to_intersection") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "distance_to_intersection" IS NOT NULL AND (CASE WHEN regexp_full_match(distance_to_intersection, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(distance_to_intersection AS DOUBLE) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'average_speed' AS column_name, 'double' AS target_type, CAST(COUNT("average_speed") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "average_speed" IS NOT NULL AND (CASE WHEN regexp_full_match(average_speed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(average_speed AS DOUBLE) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'lane_occupancy_rate' AS column_name, 'double' AS target_type, CAST(COUNT("lane_occupancy_rate") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "lane_occupancy_rate" IS NOT NULL AND (CASE WHEN regexp_full_match(lane_occupancy_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(lane_occupancy_rate AS DOUBLE) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'jam_density_index' AS column_name, 'double' AS target_type, CAST(COUNT("jam_density_index") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "jam_density_index" IS NOT NULL AND (CASE WHEN regexp_full_match(jam_density_index, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(jam_density_index AS DOUBLE) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'lane_changes_per_minute' AS column_name, 'double' AS target_type, CAST(COUNT("lane_changes_per_minute") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "lane_changes_per_minute" IS NOT NULL AND (CASE WHEN regexp_full_match(lane_changes_per_minute, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(lane_changes_per_minute AS DOUBLE) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'stop_duration_avg' AS column_name, 'double' AS target_type, CAST(COUNT("stop_duration_avg") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "stop_duration_avg" IS NOT NULL AND (CASE WHEN regexp_full_match(stop_duration_avg, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(stop_duration_avg AS DOUBLE) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'visibility_range' AS column_name, 'double' AS target_type, CAST(COUNT("visibility_range") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "visibility_range" IS NOT NULL AND (CASE WHEN regexp_full_match(visibility_range, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(visibility_range AS DOUBLE) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'v2x_packet_loss_rate' AS column_name, 'double' AS target_type, CAST(COUNT("v2x_packet_loss_rate") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "v2x_packet_loss_rate" IS NOT NULL AND (CASE WHEN regexp_full_match(v2x_packet_loss_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(v2x_packet_loss_rate AS DOUBLE) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'v2v_beacon_interval_avg' AS column_name, 'double' AS target_type, CAST(COUNT("v2v_beacon_interval_avg") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "v2v_beacon_interval_avg" IS NOT NULL AND (CASE WHEN regexp_full_match(v2v_beacon_interval_avg, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(v2v_beacon_interval_avg AS DOUBLE) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
UNION ALL
SELECT 'v2x_message_delay_avg' AS column_name, 'double' AS target_type, CAST(COUNT("v2x_message_delay_avg") AS BIGINT) AS non_null,
       CAST((COUNT(*) FILTER (WHERE "v2x_message_delay_avg" IS NOT NULL AND (CASE WHEN regexp_full_match(v2x_message_delay_avg, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(v2x_message_delay_avg AS DOUBLE) END) IS NULL)) AS BIGINT) AS unparsed FROM landed
