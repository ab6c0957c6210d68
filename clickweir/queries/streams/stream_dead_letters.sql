-- uses: checked_events, collector_records_encode
SELECT event_namespace, event_hub, partition_id, message_offset, event_index, error_codes, line
FROM checked_events
JOIN collector_records_encode USING (event_namespace, event_hub, partition_id, message_offset)
WHERE NOT is_good
