-- uses: log_messages
WITH paired AS (
    SELECT event_namespace, event_hub, partition_id, enqueued_time AS silent_since,
           lead(enqueued_time) OVER (PARTITION BY event_namespace, event_hub, partition_id
                                     ORDER BY enqueued_time) AS resumed_at,
           epoch_us(coalesce(resumed_at, max(enqueued_time) OVER ())) - epoch_us(enqueued_time) AS micros
    FROM log_messages
)
SELECT * EXCLUDE (micros), micros // 1000000 AS silent_seconds FROM paired WHERE micros > 3 * 3600e6
