-- uses: ledger
SELECT config_id, environment_name, bool_or(group_id IS NOT NULL) AS configured,
       max(end_run_timestamp) FILTER (last_known_status = 'success') AS last_success_end,
       max(run_id) FILTER (last_known_status = 'success') AS last_success_run_id,
       coalesce(max(run_id), 0) + 1 AS next_run_id
FROM load_configs FULL JOIN ledger USING (config_id, environment_name)
GROUP BY ALL
