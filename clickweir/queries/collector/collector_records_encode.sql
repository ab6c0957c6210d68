WITH hexed AS (
    SELECT *, epoch_us(enqueued_time) // 1000000 * 1000 AS timestamp_ms, [
        {'id': 210, 'digits': hex('UTF-8')},
        {'id': 220, 'digits': hex('EventHub')},
        {'id': 320, 'digits': hex('/org.example.tracker/tp2')},
        {'id': 340, 'digits': hex(body)},
        {'id': 360, 'digits': hex('application/json')},
        {'id': 31337, 'digits': hex('iglu:org.example.tracker/CollectorPayload/thrift/1-0-0')}] AS fields
    FROM hub_messages
)
SELECT event_namespace, event_hub, partition_id, message_offset, timestamp_ms,
       base64(unhex(printf('0A00C8%016X', timestamp_ms) || array_to_string([
           printf('0B%04X%08X', f.id, length(f.digits) // 2) || f.digits
           FOR f IN fields IF f.digits IS NOT NULL], '') || '00')) AS line
FROM hexed
