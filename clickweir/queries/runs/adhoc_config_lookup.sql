-- uses: adhoc_plans
SELECT request_id, CASE WHEN config_id IS NULL THEN -98 ELSE 0 END AS return_code, config_id, run_id,
       window_start, window_end, target_table_name
FROM adhoc_plans
