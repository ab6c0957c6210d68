-- uses: reported_offsets
SELECT report_id, stream_id, trigger_time, event_namespace, event_hub, partition_id, start_offset,
       end_offset
FROM reported_offsets
