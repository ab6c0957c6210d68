-- uses: checked_events
WITH marked AS (
    SELECT *,
           row_number() OVER (PARTITION BY event_namespace, event_hub, is_good, event_id
                              ORDER BY enqueued_time, partition_id, message_offset, event_index) AS copy,
           count(DISTINCT is_good) OVER (PARTITION BY message_key) = 2 AS is_mixed
    FROM checked_events
)
SELECT event_namespace, event_hub, (enqueued_time + INTERVAL 8 HOUR)::DATE AS local_date,
       count(DISTINCT message_key) AS messages,
       count(*) FILTER (NOT readable) AS unreadable_messages,
       count(*) FILTER (readable) AS events,
       count(*) FILTER (is_good) AS good_events,
       count(*) FILTER (readable AND NOT is_good) AS rejected_events,
       count(DISTINCT message_key) FILTER (is_mixed) AS mixed_messages,
       count(*) FILTER (is_good AND copy > 1) AS repeated_events
FROM marked GROUP BY ALL
