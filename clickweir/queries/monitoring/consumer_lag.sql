-- uses: reported_offsets, log_messages
WITH positions AS (
    SELECT stream_id, event_namespace, event_hub, partition_id, max(end_offset) AS next_sequence_number
    FROM (FROM reported_offsets
          QUALIFY rank() OVER (PARTITION BY stream_id ORDER BY trigger_time DESC, report_id DESC) = 1)
    GROUP BY ALL
)
SELECT p.*, count(message_offset) AS backlog_messages,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS backlog_bytes,
       min(enqueued_time) AS oldest_waiting
FROM positions p LEFT JOIN log_messages m ON m.event_namespace = p.event_namespace
    AND m.event_hub = p.event_hub AND m.partition_id = p.partition_id
    AND sequence_number >= next_sequence_number
GROUP BY ALL
