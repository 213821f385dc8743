-- Records in common, only loaded and only skipped, per skipped delivery of a file.
WITH reviews_numbered AS (
    SELECT source_file, delivered_time, hash("reviewer_id", "store_name", "category", "store_address", "latitude", "longitude", "rating_count", "review_time", "review", "rating") AS record,
           delivered_time = MIN(delivered_time) OVER (PARTITION BY source_file) AS loaded
    FROM review_rows
),
reviews_counts AS (
    SELECT source_file, delivered_time, record, loaded, COUNT(*) AS n FROM reviews_numbered GROUP BY ALL
),
reviews AS (
    SELECT 'reviews' AS feed, s.source_file, s.delivered_time,
           CAST(SUM(least(s.n, coalesce(l.n, 0))) AS BIGINT) AS unchanged,
           CAST(SUM(s.n) AS BIGINT) AS size,
           (SELECT COUNT(*) FROM reviews_numbered t WHERE t.loaded AND t.source_file = s.source_file) AS loaded_size
    FROM reviews_counts s LEFT JOIN reviews_counts l ON l.loaded AND l.source_file = s.source_file AND l.record = s.record
    WHERE NOT s.loaded GROUP BY ALL
),
traffic_numbered AS (
    SELECT source_file, delivered_time, hash("timestamp", "time_of_day", "day_of_week", "gps_latitude", "gps_longitude", "road_segment_id", "distance_to_intersection", "vehicle_count", "average_speed", "lane_occupancy_rate", "jam_density_index", "hard_braking_events", "rapid_acceleration_events", "lane_changes_per_minute", "stop_duration_avg", "weather_condition", "visibility_range", "road_surface_status", "v2x_packet_loss_rate", "v2v_beacon_interval_avg", "v2x_message_delay_avg", "anomaly_label", "incident_type") AS record,
           delivered_time = MIN(delivered_time) OVER (PARTITION BY source_file) AS loaded
    FROM traffic_rows
),
traffic_counts AS (
    SELECT source_file, delivered_time, record, loaded, COUNT(*) AS n FROM traffic_numbered GROUP BY ALL
),
traffic AS (
    SELECT 'traffic' AS feed, s.source_file, s.delivered_time,
           CAST(SUM(least(s.n, coalesce(l.n, 0))) AS BIGINT) AS unchanged,
           CAST(SUM(s.n) AS BIGINT) AS size,
           (SELECT COUNT(*) FROM traffic_numbered t WHERE t.loaded AND t.source_file = s.source_file) AS loaded_size
    FROM traffic_counts s LEFT JOIN traffic_counts l ON l.loaded AND l.source_file = s.source_file AND l.record = s.record
    WHERE NOT s.loaded GROUP BY ALL
)
SELECT feed, source_file, delivered_time, unchanged, loaded_size - unchanged AS only_loaded, size - unchanged AS only_skipped
FROM (SELECT * FROM reviews UNION ALL SELECT * FROM traffic)
