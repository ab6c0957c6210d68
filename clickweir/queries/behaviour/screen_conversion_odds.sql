-- uses: ordered_views
WITH RECURSIVE moves AS (
    SELECT screen_name AS from_screen, to_screen, count(*) AS moves FROM ordered_views GROUP BY ALL
), odds AS (
    SELECT screen_name, count(*) AS views, 0 AS iteration, (screen_name = 'pay:done')::DOUBLE AS probability
    FROM ordered_views GROUP BY screen_name
    UNION ALL
    SELECT screen_name, views, iteration + 1,
           CASE screen_name WHEN 'pay:done' THEN 1 ELSE coalesce(weighted, 0) / views END
    FROM odds LEFT JOIN (
        SELECT from_screen, sum(moves * probability) AS weighted
        FROM moves JOIN odds ON to_screen = screen_name GROUP BY from_screen) ON from_screen = screen_name
    WHERE iteration < 20
)
SELECT screen_name, views, probability FROM odds WHERE iteration = 20
