-- One row per usable report, source and partition.
-- uses: usable_reports
WITH hubs AS (
    SELECT *, unnest(json_keys(source, '$.endOffset')) AS event_hub,
           unnest(json_extract(source, '$.endOffset.*')) AS ends
    FROM (SELECT report_id, stream_id, trigger_time, unnest(sources) AS source FROM usable_reports)
)
SELECT report_id, stream_id, trigger_time, source ->> '$.description' AS event_namespace, event_hub,
       part::BIGINT AS partition_id, end_offset::BIGINT AS end_offset,
       coalesce(source ->> ('$.startOffset."' || event_hub || '"."' || part || '"'),
                source ->> ('$.startOffset."' || part || '"'))::BIGINT AS start_offset
FROM (SELECT *, unnest(json_keys(ends)) AS part, unnest(ends ->> '$.*') AS end_offset FROM hubs)
