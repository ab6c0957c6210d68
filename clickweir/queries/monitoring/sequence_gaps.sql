-- uses: log_messages
SELECT event_namespace, event_hub, partition_id, sequence_number + 1 AS first_missing,
       lead(sequence_number) OVER in_order - 1 AS last_missing,
       last_missing - sequence_number AS missing_messages,
       enqueued_time AS before_time, lead(enqueued_time) OVER in_order AS after_time
FROM log_messages
WINDOW in_order AS (PARTITION BY event_namespace, event_hub, partition_id
                    ORDER BY sequence_number, message_offset)
QUALIFY missing_messages > 0
