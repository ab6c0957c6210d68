-- Each config with its next run, its default window and whether it is pending.
-- uses: ledger, run_high_water_marks
SELECT c.*, next_run_id AS run_id,
       CASE run_frequency WHEN 'daily'
           THEN coalesce(last_success_end, TIMESTAMP '2024-01-29 16:00:00') END AS window_start,
       CASE run_frequency WHEN 'daily' THEN TIMESTAMP '2024-01-30 16:00:00' END AS window_end,
       coalesce(active_flag = 'y' AND run_mode = 'batch', false) AND c.config_id NOT IN (
           SELECT config_id FROM ledger
           WHERE last_known_status IN ('success', 'failed')
             AND end_run_timestamp = TIMESTAMP '2024-01-30 16:00:00') AS is_pending,
       EXISTS (FROM connection_configs WHERE env = c.environment_name AND db_name = conn_name)
           AS is_connected
FROM load_configs c JOIN run_high_water_marks USING (config_id, environment_name)
