-- uses: landed
SELECT event_id, collector_tstamp, etl_tstamp, device_created_tstamp, session_id, user_id,
       screen_name, se_action, count(*) OVER same_id AS copies,
       max(collector_tstamp) OVER same_id AS last_collected,
       count(DISTINCT device_created_tstamp) OVER same_id > 1 AS id_reused
FROM landed
WINDOW same_id AS (PARTITION BY event_id)
QUALIFY row_number() OVER (same_id ORDER BY collector_tstamp, etl_tstamp, device_created_tstamp,
                           session_id, user_id, screen_name, se_action) = 1
