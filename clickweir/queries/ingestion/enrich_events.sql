-- uses: checked_events
SELECT event_namespace, event_hub, partition_id, message_offset, event_index, event_id,
       collector_tstamp, is_good, error_codes
FROM checked_events
