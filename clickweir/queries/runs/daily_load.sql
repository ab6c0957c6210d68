-- uses: config_plans, config_events
SELECT config_id, run_id, environment_name, target_table_name, window_start AS start_run_timestamp,
       window_end AS end_run_timestamp,
       CASE WHEN window_end IS NOT NULL AND is_connected AND target_table_name <> ''
                 AND event_struct_layout <> '' THEN 'success' ELSE 'failed' END AS last_known_status,
       CASE last_known_status WHEN 'success' THEN (
           SELECT count(*) FROM config_events e
           WHERE e.config_id = p.config_id AND enqueued_time >= window_start
             AND enqueued_time < window_end) END AS final_records_processed
FROM config_plans p WHERE is_pending
