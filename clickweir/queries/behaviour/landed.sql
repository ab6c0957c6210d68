-- The event table with UTC times and the local day of arrival.
SELECT * REPLACE (make_timestamp(epoch_us(collector_tstamp)) AS collector_tstamp,
                  make_timestamp(epoch_us(etl_tstamp)) AS etl_tstamp,
                  make_timestamp(epoch_us(device_created_tstamp)) AS device_created_tstamp,
                  make_timestamp(epoch_us(device_sent_tstamp)) AS device_sent_tstamp),
       (make_timestamp(epoch_us(collector_tstamp)) + INTERVAL 8 HOUR)::DATE AS local_date
FROM landed_events
