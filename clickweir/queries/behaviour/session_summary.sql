-- uses: landed, ordered_views
WITH viewed AS (
    SELECT session_id, count(*) AS views, arg_min(screen_name, place) AS entry_screen,
           arg_max(screen_name, place) AS exit_screen
    FROM ordered_views GROUP BY session_id
), paid AS (
    SELECT session_id, sum(se_value) AS amount
    FROM (SELECT DISTINCT session_id, se_property, se_value FROM landed
          WHERE se_action = 'pay_result' AND se_label = 'ok')
    GROUP BY session_id
)
SELECT session_id, count(DISTINCT event_id) AS events, min(device_created_tstamp) AS started_at,
       max(device_created_tstamp) AS ended_at, min(collector_tstamp) AS arrived_at,
       coalesce(views, 0) AS views, entry_screen, exit_screen,
       last(user_id ORDER BY device_created_tstamp NULLS FIRST, user_id) FILTER (user_id <> '') AS user_id,
       coalesce(amount, 0) AS paid_amount
FROM landed LEFT JOIN viewed USING (session_id) LEFT JOIN paid USING (session_id)
WHERE session_id IS NOT NULL GROUP BY ALL
