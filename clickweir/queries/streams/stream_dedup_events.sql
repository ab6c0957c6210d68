-- uses: checked_events
SELECT event_namespace, event_hub, event_id, partition_id, message_offset, event_index,
       collector_tstamp, device_created_tstamp, user_id
FROM checked_events WHERE is_good
QUALIFY row_number() OVER (PARTITION BY event_namespace, event_hub, event_id
                           ORDER BY enqueued_time, partition_id, message_offset, event_index) = 1
