WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM connection_configs)
            WHERE env = environment_name AND db_name = conn_name) AS connections,
           count(nullif(target_table_name, '')) OVER (PARTITION BY target_table_name) AS writers
    FROM load_configs
), judged AS (
    SELECT config_id, environment_name,
           coalesce(active_flag, '') NOT IN ('y', 'n') AS unknown_flag,
           coalesce(run_mode, '') NOT IN ('batch', 'stream') AS unknown_mode,
           run_mode = 'batch' AND coalesce(run_frequency, '') <> 'daily' AS no_window,
           connections = 0 AS no_connection, connections > 1 AS conflicting_connections,
           writers = 0 AS no_target, writers > 1 AS shared_target,
           nullif(event_struct_layout, '') IS NULL AS no_layout
    FROM counted
)
SELECT config_id, environment_name, problem
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (config_id, environment_name)) INTO NAME problem VALUE applies)
WHERE applies
