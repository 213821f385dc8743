-- The raw order table once the always-on drain has caught up: one row per log position.
SELECT DISTINCT ON (topic, "partition", "offset")
       topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
       decode(value) AS raw_payload, decode(key) AS kafka_key, "timestamp" AS kafka_timestamp
FROM order_messages
