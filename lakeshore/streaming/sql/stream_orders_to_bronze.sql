-- The raw order table after a drain: one row per log position, payload as text.
SELECT DISTINCT ON (topic, "partition", "offset")
       decode(value) AS raw_payload, decode(key) AS kafka_key, topic AS kafka_topic,
       "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS kafka_timestamp,
       'kafka_orders_stream' AS source_system
FROM order_messages
