-- uses: log_messages
SELECT event_namespace, event_hub,
       time_bucket(INTERVAL 5 MINUTE, enqueued_time) - to_minutes(earlier) AS window_start,
       count(*) AS messages, coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes,
       coalesce(max(octet_length(body)), 0) AS largest_body,
       count(DISTINCT partition_id) AS active_partitions
FROM (SELECT *, unnest([0, 5, 10]) AS earlier FROM log_messages)
GROUP BY ALL
