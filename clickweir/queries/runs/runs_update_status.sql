-- uses: ledger
WITH updates AS (
    SELECT config_id, run_id, new_status, records_processed,
           make_timestamp(epoch_us(requested_at)) AS updated_at
    FROM run_requests WHERE kind = 'status' AND new_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY config_id, run_id
                               ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT config_id, run_id, environment_name, start_run_timestamp, end_run_timestamp,
       target_table_name, coalesce(new_status, last_known_status) AS last_known_status,
       CASE WHEN new_status IS NULL THEN final_records_processed ELSE records_processed END
           AS final_records_processed,
       create_timestamp, coalesce(updated_at, update_timestamp) AS update_timestamp
FROM ledger LEFT JOIN updates USING (config_id, run_id)
