-- Each ad hoc request with its config, run id, window and target.
-- uses: config_plans, config_connections
WITH served AS (
    SELECT r.*, (SELECT min(config_id) FROM config_plans p JOIN config_connections c USING (config_id)
                 WHERE run_mode = 'batch' AND p.environment_name = r.environment_name
                   AND c.event_namespace = r.event_namespace AND c.event_hub = r.event_hub) AS choice,
           [CASE WHEN text IN (strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d'),
                               strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'))
                 THEN try_cast(text AS TIMESTAMP) - INTERVAL 8 HOUR END
            FOR text IN [start_text, end_text]] AS given
    FROM run_requests r WHERE kind = 'adhoc'
)
SELECT request_id, p.config_id, p.environment_name, event_namespace, event_hub, event_struct_layout,
       p.run_id - 1 + row_number() OVER (PARTITION BY choice ORDER BY requested_at, request_id) AS run_id,
       CASE WHEN choice IS NOT NULL AND start_text <> '' THEN given[1] ELSE window_start END AS window_start,
       CASE WHEN choice IS NOT NULL AND end_text <> '' THEN given[2] ELSE window_end END AS window_end,
       CASE WHEN choice IS NOT NULL AND served.target_table_name <> '' THEN served.target_table_name
            ELSE p.target_table_name END AS target_table_name
FROM served LEFT JOIN config_plans p ON p.config_id = choice
