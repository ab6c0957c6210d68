-- uses: landed
WITH millis AS (
    SELECT DISTINCT event_id, collector_tstamp, device_created_tstamp, device_sent_tstamp,
           epoch_us(device_sent_tstamp) // 1000 - epoch_us(device_created_tstamp) // 1000 AS waited,
           epoch_us(device_sent_tstamp) // 1000 - epoch_us(collector_tstamp) // 1000 AS ahead, local_date
    FROM landed
)
SELECT * EXCLUDE (waited, ahead, local_date), CASE WHEN waited >= 0 THEN waited END AS queued_ms,
       make_timestamp(epoch_us(collector_tstamp) - 1000 * coalesce(queued_ms, 0)) AS derived_tstamp,
       ahead AS clock_offset_ms, (derived_tstamp + INTERVAL 8 HOUR)::DATE < local_date AS is_late
FROM millis
