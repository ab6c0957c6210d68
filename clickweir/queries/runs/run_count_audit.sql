-- uses: ledger, config_connections, checked_events
WITH runs AS (
    SELECT config_id, run_id, start_run_timestamp, end_run_timestamp, max(final_records_processed) AS recorded
    FROM ledger SEMI JOIN load_configs USING (config_id, environment_name)
    WHERE last_known_status = 'success' AND start_run_timestamp >= TIMESTAMP '2024-01-23 16:00:00'
      AND end_run_timestamp > start_run_timestamp AND end_run_timestamp <= TIMESTAMP '2024-01-31 01:00:00'
    GROUP BY ALL
), sent AS (
    SELECT config_id, enqueued_time, is_good
    FROM checked_events
    JOIN (SELECT DISTINCT config_id, event_namespace, event_hub FROM config_connections)
        USING (event_namespace, event_hub)
), counted AS (
    SELECT runs.*, count(*) FILTER (is_good) AS good_events, count(*) FILTER (NOT is_good) AS bad_events
    FROM runs LEFT JOIN sent ON sent.config_id = runs.config_id
        AND enqueued_time >= start_run_timestamp AND enqueued_time < end_run_timestamp
    GROUP BY ALL
)
SELECT *, CASE WHEN recorded IS NULL THEN 'unrecorded' WHEN recorded < good_events THEN 'short'
               WHEN recorded > good_events THEN 'excess' ELSE 'ok' END AS finding
FROM counted
