-- uses: valid_events
WITH views AS (
    SELECT DISTINCT client_session_id, device_created_tstamp, event_id, screen_name FROM valid_events
    WHERE client_session_id IS NOT NULL AND device_created_tstamp IS NOT NULL AND screen_name IS NOT NULL
)
SELECT *, count(*) AS moves
FROM (SELECT screen_name AS from_screen, lead(screen_name) OVER (PARTITION BY client_session_id
          ORDER BY device_created_tstamp, event_id, screen_name) AS to_screen FROM views)
WHERE to_screen IS NOT NULL GROUP BY ALL
