-- uses: adhoc_plans
SELECT config_id, run_id, environment_name, window_start AS start_run_timestamp,
       window_end AS end_run_timestamp, target_table_name, 'running' AS last_known_status,
       NULL::BIGINT AS final_records_processed, TIMESTAMP '2024-01-31 01:00:00' AS create_timestamp,
       TIMESTAMP '2024-01-31 01:00:00' AS update_timestamp
FROM adhoc_plans WHERE config_id IS NOT NULL
