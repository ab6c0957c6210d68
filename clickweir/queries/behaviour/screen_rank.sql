-- uses: ordered_views
WITH RECURSIVE screens AS (
    SELECT screen_name, count(*) AS views, count(to_screen) AS onward, count(*) OVER () AS n
    FROM ordered_views GROUP BY screen_name
), moves AS (
    SELECT screen_name, to_screen, count(*) AS moves FROM ordered_views
    WHERE to_screen IS NOT NULL GROUP BY ALL
), scores AS (
    SELECT *, 0 AS iteration, 1 / n AS score FROM screens
    UNION ALL
    SELECT s.screen_name, views, onward, n, iteration + 1, 0.15 / n + 0.85 * (
        coalesce(received, 0) + sum(CASE onward WHEN 0 THEN score ELSE 0 END) OVER () / n)
    FROM scores s LEFT JOIN (
        SELECT to_screen, sum(score * moves / onward) AS received
        FROM scores JOIN moves USING (screen_name) GROUP BY to_screen) ON to_screen = s.screen_name
    WHERE iteration < 20
)
SELECT screen_name, views, score FROM scores WHERE iteration = 20
