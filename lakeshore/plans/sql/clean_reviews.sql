-- Quarantine split of the landed review records.
WITH first_delivery AS (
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
clean AS (SELECT * FROM tagged WHERE dq_status = 'valid')
SELECT reviewer_id, store_name, category, store_address, latitude, longitude, rating_count, review_time,
       review, rating_raw, rating, has_coordinates, source_file, dq_status
FROM tagged
