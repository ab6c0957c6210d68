-- uses: ordered_views
WITH paths AS (
    SELECT session_id, screen_name AS screen_1, lead(screen_name, 1) OVER in_order AS screen_2,
           lead(screen_name, 2) OVER in_order AS screen_3, lead(screen_name, 3) OVER in_order AS screen_4
    FROM ordered_views WHERE screen_name IS DISTINCT FROM to_screen
    WINDOW in_order AS (PARTITION BY session_id ORDER BY place)
), counted AS (
    SELECT * EXCLUDE (session_id), count(DISTINCT session_id) AS sessions, count(*) AS occurrences
    FROM paths WHERE screen_4 IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY sessions DESC, occurrences DESC, screen_1, screen_2, screen_3,
                           screen_4))::INT AS path_rank, *
FROM counted QUALIFY path_rank <= 100
