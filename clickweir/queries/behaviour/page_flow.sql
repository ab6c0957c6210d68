-- uses: ordered_views
SELECT screen_name AS from_screen, to_screen, count(*) AS moves, count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY screen_name) AS share,
       median((epoch_us(next_time) - epoch_us(device_created_tstamp)) / 1e6) AS median_seconds
FROM ordered_views GROUP BY screen_name, to_screen
