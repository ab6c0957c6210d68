-- uses: log_messages
SELECT event_namespace, event_hub, partition_id, count(*) AS messages,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes,
       min(message_offset) AS first_offset, max(message_offset) AS last_offset,
       arg_max(sequence_number, message_offset) AS last_sequence_number,
       arg_max(enqueued_time, message_offset) AS last_enqueued_time,
       count(*) / sum(count(*)) OVER (PARTITION BY event_namespace, event_hub) AS hub_share
FROM log_messages GROUP BY event_namespace, event_hub, partition_id
