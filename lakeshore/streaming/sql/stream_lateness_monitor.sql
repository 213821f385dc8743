-- Messages per payload arrival hour and lateness class, each log position once.
WITH positions AS (
    SELECT DISTINCT ON (topic, "partition", "offset") decode(value) AS v
    FROM order_messages
),
instants AS (
    SELECT timezone('UTC', TRY_CAST(json_extract_string(v, '$.event_time') AS TIMESTAMPTZ)) AS event_time,
           timezone('UTC', TRY_CAST(json_extract_string(v, '$.ingestion_time') AS TIMESTAMPTZ)) AS arrived
    FROM positions
    WHERE v IS NOT NULL AND json_valid(v)
),
timed AS (
    SELECT date_trunc('hour', arrived) AS arrival_hour,
           (epoch(date_trunc('second', arrived)) - epoch(date_trunc('second', event_time))) / 3600.0 AS h
    FROM instants
    WHERE event_time IS NOT NULL AND arrived IS NOT NULL
)
SELECT arrival_hour,
       CASE WHEN h < 0 THEN 'early' WHEN h = 0 THEN 'on_time' WHEN h <= 48 THEN 'late' ELSE 'too_late' END
           AS lateness_class,
       count(*) AS messages
FROM timed
GROUP BY ALL
