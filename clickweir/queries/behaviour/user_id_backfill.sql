-- uses: landed
WITH events AS (
    SELECT domain_userid, device_created_tstamp, event_id, min(nullif(user_id, '')) AS own
    FROM landed WHERE domain_userid <> '' AND device_created_tstamp IS NOT NULL GROUP BY ALL
), flanked AS (
    SELECT *, lag(own IGNORE NULLS) OVER in_order AS earlier,
           CASE WHEN lead(CASE WHEN own IS NOT NULL THEN device_created_tstamp END IGNORE NULLS)
                         OVER in_order <= device_created_tstamp + INTERVAL 30 MINUTE
                THEN lead(own IGNORE NULLS) OVER in_order END AS later
    FROM events
    WINDOW in_order AS (PARTITION BY domain_userid ORDER BY device_created_tstamp, event_id)
)
SELECT domain_userid, device_created_tstamp, event_id, coalesce(own, later, earlier) AS resolved_user_id,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN later IS NOT NULL THEN 'next'
            WHEN earlier IS NOT NULL THEN 'previous' ELSE 'none' END AS basis
FROM flanked
