-- uses: ledger
WITH paired AS (
    SELECT r.config_id, r.environment_name, r.run_id, r.create_timestamp, r.start_run_timestamp,
           r.end_run_timestamp, count(later.run_id) AS later_runs,
           min(later.run_id) FILTER (later.last_known_status = 'success'
               AND later.start_run_timestamp <= r.start_run_timestamp
               AND later.end_run_timestamp >= r.end_run_timestamp) AS recovered_by
    FROM ledger r LEFT JOIN ledger later ON later.config_id = r.config_id
        AND later.environment_name = r.environment_name AND later.create_timestamp > r.create_timestamp
    WHERE r.last_known_status = 'running' AND r.create_timestamp < TIMESTAMP '2024-01-30 19:00:00'
    GROUP BY ALL
)
SELECT * EXCLUDE (later_runs, recovered_by),
       CASE WHEN recovered_by IS NOT NULL THEN 'recovered' WHEN later_runs > 0 THEN 'restarted'
            ELSE 'open' END AS state,
       recovered_by
FROM paired
