-- New or changed stores per snapshot after the first.
WITH rows_ AS (
    SELECT DISTINCT snapshot_time, store_id, store_name, store_address, latitude, longitude, profile_source
    FROM store_profiles WHERE store_id IS NOT NULL
),
prev AS (
    SELECT *,
           lag(snapshot_time) OVER w AS prev_time, lag(store_name) OVER w AS p_name,
           lag(store_address) OVER w AS p_address, lag(latitude) OVER w AS p_lat,
           lag(longitude) OVER w AS p_lon, lag(profile_source) OVER w AS p_source
    FROM rows_ WINDOW w AS (PARTITION BY store_id ORDER BY snapshot_time)
)
SELECT timezone('UTC', snapshot_time) AS snapshot_time, store_id,
       CASE WHEN prev_time IS NULL THEN 'new' ELSE 'changed' END AS change_kind
FROM prev
WHERE snapshot_time > (SELECT MIN(snapshot_time) FROM store_profiles)
  AND (prev_time IS NULL
       OR store_name IS DISTINCT FROM p_name OR store_address IS DISTINCT FROM p_address
       OR round_even(latitude, 6) IS DISTINCT FROM round_even(p_lat, 6)
       OR round_even(longitude, 6) IS DISTINCT FROM round_even(p_lon, 6)
       OR profile_source IS DISTINCT FROM p_source)
