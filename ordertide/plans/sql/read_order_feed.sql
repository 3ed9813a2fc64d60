SELECT DISTINCT kafka_partition, kafka_offset, broker_ts AS event_ts, msg_key, payload
FROM order_feed
