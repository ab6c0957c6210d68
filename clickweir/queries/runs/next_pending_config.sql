-- uses: config_plans
SELECT group_id, environment_name, count(*) AS configs, count(*) FILTER (is_pending) AS pending,
       min(config_id) FILTER (is_pending) AS next_config_id,
       CASE WHEN bool_or(is_pending) THEN 0 ELSE -99 END AS return_code,
       CASE WHEN bool_or(is_pending) THEN 'success' ELSE 'Nothing more to process' END AS return_message
FROM config_plans GROUP BY group_id, environment_name
