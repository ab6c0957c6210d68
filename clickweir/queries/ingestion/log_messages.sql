-- The message log with UTC times.
SELECT * REPLACE (make_timestamp(epoch_us(enqueued_time)) AS enqueued_time),
       row(event_namespace, event_hub, partition_id, message_offset)::VARCHAR AS message_key
FROM hub_messages
