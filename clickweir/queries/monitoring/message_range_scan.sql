-- uses: reported_offsets
SELECT event_namespace, event_hub, partition_id, message_offset,
       coalesce(saved, -1) AS start_position, sequence_number,
       epoch_us(enqueued_time) // 1000000 AS enqueued_seconds, try(decode(body)) AS body_text
FROM hub_messages
LEFT JOIN (SELECT event_namespace, event_hub, partition_id, max(end_offset) AS saved
           FROM reported_offsets GROUP BY ALL) USING (event_namespace, event_hub, partition_id)
WHERE sequence_number >= start_position
