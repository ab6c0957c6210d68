-- uses: adhoc_plans, checked_events
SELECT request_id, CASE WHEN config_id IS NULL THEN -98 ELSE 0 END AS return_code, config_id,
       window_start, window_end, target_table_name,
       CASE WHEN window_start IS NOT NULL AND window_end IS NOT NULL AND target_table_name <> ''
                 AND event_struct_layout <> '' THEN 'success'
            WHEN config_id IS NOT NULL THEN 'failed' END AS status,
       CASE status WHEN 'success' THEN (
           SELECT count(*) FROM checked_events e
           WHERE is_good AND e.event_namespace = p.event_namespace AND e.event_hub = p.event_hub
             AND enqueued_time >= window_start AND enqueued_time < window_end) END AS records
FROM adhoc_plans p
