-- uses: landed
WITH scoped AS (
    SELECT *, false AS all_apps FROM landed
    UNION ALL SELECT * REPLACE (NULL AS app_id), true FROM landed
)
SELECT local_date, all_apps, app_id, count(DISTINCT event_id) AS events,
       count(DISTINCT nullif(user_id, '')) AS users,
       count(DISTINCT nullif(domain_userid, '')) AS devices,
       count(DISTINCT nullif(session_id, '')) AS sessions,
       count(DISTINCT nullif(user_id, '')) FILTER (local_date = first_date) AS new_users
FROM (SELECT *, min(local_date) OVER (PARTITION BY all_apps, app_id, user_id) AS first_date FROM scoped)
GROUP BY ALL
