-- uses: landed, ordered_views
WITH steps(step, screen_name, pattern) AS (VALUES
    (1, 'pay:start', '%1%'), (2, 'pay:amount', '%1%2%'), (3, 'pay:confirm', '%1%2%3%'),
    (4, 'pay:done', '%1%2%3%4%')
), trails AS (
    SELECT session_id, string_agg(step::VARCHAR, '' ORDER BY place) AS trail
    FROM ordered_views JOIN steps USING (screen_name) GROUP BY session_id HAVING trail LIKE '%1%'
), counted AS (
    SELECT local_date, step, screen_name, count(*) FILTER (trail LIKE pattern) AS sessions
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM trails) JOIN steps USING (step)
    JOIN (SELECT session_id, min(local_date) AS local_date FROM landed GROUP BY ALL) USING (session_id)
    GROUP BY ALL
)
SELECT *, sessions / nullif(lag(sessions) OVER (PARTITION BY local_date ORDER BY step), 0) AS conversion
FROM counted
