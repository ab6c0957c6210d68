-- uses: raw_events
SELECT event_namespace, event_hub, partition_id, message_offset, event_index, payload_version,
       cardinality(params)::INT AS key_count, params['eid'] AS raw_event_id,
       params['uid'] AS raw_user_id,
       CASE WHEN NOT readable THEN 'malformed_payload' END AS error_code
FROM raw_events
