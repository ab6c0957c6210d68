SELECT depth, CASE WHEN depth >= 1 THEN mobile_context[1].os_type END AS os_type,
       CASE WHEN depth >= 2 THEN mobile_context[1].os_version END AS os_version,
       CASE WHEN depth >= 3 THEN mobile_context[1].network_type END AS network_type,
       count(DISTINCT event_id) AS events, count(DISTINCT nullif(domain_userid, '')) AS devices,
       count(DISTINCT nullif(session_id, '')) AS sessions
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM landed_events)
GROUP BY ALL
