-- uses: config_connections
WITH facts AS (
    SELECT event_namespace, event_hub, message_offset, octet_length(body) AS bytes FROM hub_messages
    UNION ALL BY NAME
    SELECT event_namespace, event_hub, config_id
    FROM config_connections JOIN load_configs USING (config_id)
    WHERE active_flag = 'y' AND run_mode IN ('batch', 'stream')
      AND event_namespace IS NOT NULL AND event_hub IS NOT NULL
)
SELECT event_namespace, event_hub, count(message_offset) AS messages,
       coalesce(sum(bytes), 0)::BIGINT AS body_bytes, count(DISTINCT config_id) AS active_configs,
       CASE WHEN active_configs = 0 THEN 'unread' WHEN messages = 0 THEN 'silent' ELSE 'covered' END
           AS state
FROM facts GROUP BY event_namespace, event_hub
