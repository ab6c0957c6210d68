-- uses: config_plans, config_events
SELECT config_id, target_table_name,
       CASE WHEN group_id <> 0 OR environment_name NOT IN ('dev', 'UAT', 'UAT1', 'UAT2', 'PRE', 'PROD')
                THEN 'bad_parameter'
            WHEN is_connected AND target_table_name <> '' AND event_struct_layout <> '' THEN 'stopped'
            ELSE 'bad_config' END AS outcome,
       CASE outcome WHEN 'stopped' THEN run_id END AS run_id,
       CASE outcome WHEN 'stopped'
           THEN (SELECT count(*) FROM config_events e WHERE e.config_id = p.config_id) END AS records
FROM config_plans p WHERE run_mode = 'stream'
