-- uses: ledger
WITH runs AS (
    SELECT DISTINCT config_id, environment_name, run_id, start_run_timestamp, end_run_timestamp
    FROM ledger WHERE last_known_status = 'success' AND start_run_timestamp < end_run_timestamp
), stretches AS (
    SELECT *, lead(since) OVER (PARTITION BY config_id, environment_name ORDER BY since) AS until
    FROM (SELECT DISTINCT config_id, environment_name,
                 unnest([start_run_timestamp, end_run_timestamp]) AS since FROM runs)
    QUALIFY until IS NOT NULL
), covered AS (
    SELECT *, (SELECT count(*) FROM runs r
               WHERE r.config_id = s.config_id AND r.environment_name = s.environment_name
                 AND start_run_timestamp <= since AND end_run_timestamp > since) AS covering
    FROM stretches s
), islands AS (
    SELECT *, CASE covering WHEN 0 THEN 'gap' WHEN 1 THEN 'once' ELSE 'overlap' END AS finding,
           row_number() OVER (PARTITION BY config_id, environment_name ORDER BY since)
           - row_number() OVER (PARTITION BY config_id, environment_name, finding ORDER BY since) AS island
    FROM covered
)
SELECT config_id, environment_name, min(since) AS range_start, max(until) AS range_end, finding,
       max(covering) AS max_runs
FROM islands WHERE finding <> 'once' GROUP BY config_id, environment_name, finding, island
