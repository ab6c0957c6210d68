-- uses: config_plans, next_pending_config, config_connections
WITH loadable AS (
    SELECT environment_name, config_id, run_id, window_start, window_end, target_table_name,
           p.event_struct_layout, event_namespace, event_hub, event_storage_account,
           event_container_name, event_folder_location, event_consumer_group
    FROM config_plans p JOIN config_connections USING (config_id)
    QUALIFY row_number() OVER (PARTITION BY config_id ORDER BY event_namespace, event_hub,
        event_storage_account, event_container_name, event_folder_location, event_consumer_group) = 1
), chosen AS (
    SELECT request_id, environment_name AS environment, configs,
           CASE WHEN configs > 0 THEN coalesce(config_id, next_config_id) END AS choice
    FROM run_requests LEFT JOIN next_pending_config USING (group_id, environment_name)
    WHERE kind = 'regular'
)
SELECT request_id,
       CASE WHEN configs IS NULL THEN -1 WHEN choice IS NULL THEN -99
            WHEN config_id IS NULL THEN -98 ELSE 0 END AS return_code,
       CASE return_code WHEN -1 THEN 'Error parameter' WHEN -99 THEN 'Nothing more to process'
            WHEN -98 THEN 'Incorrect input combination' ELSE 'success' END AS return_message,
       loadable.* EXCLUDE (environment_name)
FROM chosen LEFT JOIN loadable ON config_id = choice AND environment_name = environment
