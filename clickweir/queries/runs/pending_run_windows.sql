-- uses: config_plans
SELECT config_id, group_id, environment_name, target_table_name, run_id, window_start, window_end
FROM config_plans WHERE is_pending
