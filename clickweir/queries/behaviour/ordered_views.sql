-- Each session's distinct views, numbered and with the view that follows.
-- uses: landed
SELECT *, row_number() OVER in_order AS place, lead(screen_name) OVER in_order AS to_screen,
       lead(device_created_tstamp) OVER in_order AS next_time
FROM (SELECT DISTINCT session_id, device_created_tstamp, event_id, screen_name FROM landed)
WHERE COLUMNS(*) IS NOT NULL
WINDOW in_order AS (PARTITION BY session_id ORDER BY device_created_tstamp, event_id, screen_name)
