-- uses: checked_events
SELECT event_namespace, event_hub, partition_id, message_offset, event_index, event_id, event,
       app_id, user_id, collector_tstamp, device_created_tstamp, se_label, se_value,
       client_session_id, screen_name, os_type
FROM checked_events WHERE is_good
