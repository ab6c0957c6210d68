-- uses: typed_events
SELECT event_namespace, event_hub, partition_id, message_offset, event_index, event, event_id,
       app_id, platform, tracker_version, user_id, domain_userid, os_timezone, lang,
       collector_tstamp, device_created_tstamp, device_sent_tstamp, se_category, se_action,
       se_label, se_value, screen_width, screen_height,
       coalesce(array_to_string(invalid_keys, ','), '') AS invalid_keys
FROM typed_events WHERE readable
