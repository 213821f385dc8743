-- Loaded or skipped, and record count, per file delivery.
WITH deliveries AS (
    SELECT 'reviews' AS feed, source_file, delivered_time, COUNT(*) AS records FROM review_rows GROUP BY 2, 3
    UNION ALL
    SELECT 'traffic' AS feed, source_file, delivered_time, COUNT(*) AS records FROM traffic_rows GROUP BY 2, 3
)
SELECT feed, source_file, timezone('UTC', delivered_time) AS delivered_time,
       CAST(timezone('UTC', delivered_time) AS DATE) AS ingestion_date,
       delivered_time = MIN(delivered_time) OVER (PARTITION BY feed, source_file) AS loaded,
       CAST(records AS BIGINT) AS records
FROM deliveries
