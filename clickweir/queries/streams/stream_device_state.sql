-- uses: landed
SELECT domain_userid, min(collector_tstamp) AS first_seen, max(collector_tstamp) AS last_seen,
       last(user_id ORDER BY collector_tstamp, device_created_tstamp NULLS FIRST, user_id)
           FILTER (user_id <> '') AS last_user_id,
       last(screen_name ORDER BY collector_tstamp, device_created_tstamp NULLS FIRST, screen_name)
           FILTER (screen_name <> '') AS last_screen,
       last(tracker_version ORDER BY collector_tstamp, device_created_tstamp NULLS FIRST, tracker_version)
           FILTER (tracker_version <> '') AS last_tracker_version,
       max(session_index) AS max_session_index
FROM landed WHERE domain_userid <> '' GROUP BY domain_userid
