-- uses: checked_events
SELECT app_id, tracker_version, error_code, count(*) AS bad_events, count(*) / max(total) AS share,
       count(DISTINCT publisher) AS publishers, min(enqueued_time) AS first_seen,
       max(enqueued_time) AS last_seen
FROM (SELECT *, unnest(codes) AS error_code
      FROM (SELECT *, count(*) OVER (PARTITION BY app_id, tracker_version) AS total FROM checked_events))
GROUP BY ALL
