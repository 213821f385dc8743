-- Quarantine split of the landed traffic records.
WITH first_delivery AS (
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
clean AS (SELECT * FROM tagged WHERE dq_status = 'valid')
SELECT timestamp_raw, event_time, event_date, road_segment_id, gps_latitude, gps_longitude, vehicle_count,
       average_speed, lane_occupancy_rate, jam_density_index, hard_braking_events, rapid_acceleration_events,
       anomaly_label, weather_condition, road_surface_status, incident_type, dq_status
FROM tagged
