-- Per log partition: delivered and stored positions, offsets and payload health.
WITH stored AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
           decode(value) AS v
    FROM order_messages
),
health AS (
    SELECT *, v IS NULL AS null_payload, v IS NOT NULL AND NOT json_valid(v) AS invalid_payload,
           CASE WHEN v IS NOT NULL AND json_valid(v) THEN json_extract_string(v, '$.order_id') END AS order_id
    FROM stored
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp", "partition", "offset", topic) AS nth
    FROM health
),
delivered AS (
    SELECT topic, "partition", count(*) AS delivered FROM order_messages GROUP BY ALL
)
SELECT d.topic, d."partition", d.delivered,
       count(*) AS stored, d.delivered - count(*) AS replays_dropped,
       min(r."offset") AS min_offset, max(r."offset") AS max_offset,
       count(*) FILTER (WHERE null_payload) AS null_payloads,
       count(*) FILTER (WHERE invalid_payload) AS invalid_payloads,
       count(*) FILTER (WHERE order_id IS NOT NULL AND nth > 1) AS repeated_order_ids
FROM delivered d JOIN ranked r ON r.topic = d.topic AND r."partition" = d."partition"
GROUP BY d.topic, d."partition", d.delivered
