-- uses: ledger
WITH runs AS (
    SELECT *, last_known_status = 'success' AS succeeded, last_known_status = 'failed' AS failed,
           max(create_timestamp) FILTER (last_known_status = 'success')
               OVER (PARTITION BY config_id, environment_name) AS last_success
    FROM (SELECT DISTINCT * FROM ledger)
)
SELECT config_id, environment_name, count(*) AS runs, count(*) FILTER (succeeded) AS successes,
       count(*) FILTER (failed) AS failures,
       successes / nullif(successes + failures, 0) AS success_rate,
       coalesce(sum(final_records_processed) FILTER (succeeded), 0)::BIGINT AS records_loaded,
       median((epoch_us(update_timestamp) - epoch_us(create_timestamp)) / 1e6) FILTER (succeeded)
           AS median_seconds,
       count(*) FILTER (failed AND (last_success IS NULL OR create_timestamp > last_success))
           AS failure_streak
FROM runs GROUP BY config_id, environment_name
