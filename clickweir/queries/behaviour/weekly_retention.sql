-- uses: landed
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', local_date)::DATE AS week,
           min(date_trunc('week', local_date)::DATE) OVER (PARTITION BY user_id) AS cohort_week
    FROM landed WHERE user_id <> ''
), calendar AS (
    SELECT cohort_week,
           unnest(range(((SELECT max(week) FROM weeks) - cohort_week) // 7 + 1))::INT AS week_number,
           count(DISTINCT user_id) AS cohort_users
    FROM weeks GROUP BY cohort_week
)
SELECT c.*, count(user_id) AS active_users, count(user_id) / max(cohort_users) AS retention
FROM calendar c LEFT JOIN weeks w ON w.cohort_week = c.cohort_week AND week = c.cohort_week + 7 * week_number
GROUP BY ALL
