-- uses: checked_events
WITH hourly AS (
    SELECT event_namespace, event_hub, date_trunc('hour', enqueued_time) AS hour_start, codes
    FROM checked_events
), top_errors AS (
    SELECT * EXCLUDE (code, carriers), first(code ORDER BY carriers DESC, code) AS top_error
    FROM (SELECT *, count(*) AS carriers
          FROM (SELECT * EXCLUDE (codes), unnest(codes) AS code FROM hourly) GROUP BY ALL)
    GROUP BY ALL
)
SELECT event_namespace, event_hub, hour_start, count(*) AS events, count(codes) AS bad_events,
       count(codes) / count(*) AS bad_share, top_error
FROM hourly JOIN top_errors USING (event_namespace, event_hub, hour_start)
GROUP BY ALL HAVING events >= 20 AND 10 * bad_events > events
