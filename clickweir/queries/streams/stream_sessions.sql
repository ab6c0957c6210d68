-- uses: landed
WITH marked AS (
    SELECT *, collector_tstamp > lag(collector_tstamp) OVER (PARTITION BY domain_userid
        ORDER BY collector_tstamp) + INTERVAL 30 MINUTE AS starts
    FROM landed WHERE domain_userid <> ''
)
SELECT domain_userid, min(collector_tstamp) AS visit_start, max(collector_tstamp) AS visit_end,
       count(DISTINCT event_id) AS events, count(DISTINCT session_id) AS client_sessions
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY domain_userid ORDER BY collector_tstamp)
          AS visit FROM marked)
GROUP BY domain_userid, visit
