-- uses: log_messages
SELECT event_namespace, event_hub, partition_id, message_offset, sequence_number, enqueued_time,
       enqueued_time::DATE AS folder_date, octet_length(body) AS body_bytes, sha256(body) AS body_digest
FROM log_messages
