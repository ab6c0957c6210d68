-- Covers values that print without an exponent.
-- uses: landed
SELECT event_id, to_json(formatted)::VARCHAR AS json_line
FROM (SELECT * EXCLUDE (local_date) REPLACE (
          strftime(collector_tstamp, '%Y-%m-%dT%H:%M:%S.%gZ') AS collector_tstamp,
          strftime(etl_tstamp, '%Y-%m-%dT%H:%M:%S.%gZ') AS etl_tstamp,
          strftime(device_created_tstamp, '%Y-%m-%dT%H:%M:%S.%gZ') AS device_created_tstamp,
          strftime(device_sent_tstamp, '%Y-%m-%dT%H:%M:%S.%gZ') AS device_sent_tstamp,
          CASE WHEN isfinite(se_value) THEN se_value END AS se_value)
      FROM landed) formatted
