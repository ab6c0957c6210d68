WITH cells AS (
    SELECT line_id, [nullif(cell, '') FOR cell IN string_split(line, e'\t')] AS c FROM event_lines
), timed AS (
    SELECT *, [CASE WHEN strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') = cell
                    THEN try_cast(cell AS TIMESTAMP) END FOR cell IN c] AS t
    FROM cells
), judged AS (
    SELECT *, CASE WHEN len(c) = 16 THEN concat_ws(',',
        CASE WHEN t[1] IS NULL THEN 'collector_tstamp' END,
        CASE WHEN t[2] IS NULL AND c[2] IS NOT NULL THEN 'etl_tstamp' END,
        CASE WHEN c[3] IS NULL THEN 'event' END,
        CASE WHEN c[4] IS NULL THEN 'event_id' END,
        CASE WHEN t[9] IS NULL AND c[9] IS NOT NULL THEN 'device_created_tstamp' END,
        CASE WHEN NOT regexp_full_match(c[13], '-?[0-9]+(\.[0-9]+)?') THEN 'se_value' END,
        CASE WHEN NOT regexp_full_match(c[14], '[0-9]{1,9}') THEN 'session_index' END)
        ELSE 'field_count' END AS errors
    FROM timed
)
SELECT line_id, errors, t[1] AS collector_tstamp, c[3] AS event, c[4] AS event_id, c[5] AS app_id,
       c[7] AS user_id, t[9] AS device_created_tstamp, c[12] AS se_label, c[13]::DOUBLE AS se_value,
       c[14]::INT AS session_index, c[16] AS unstruct_event
FROM judged WHERE errors = ''
UNION ALL BY NAME
SELECT line_id, errors FROM judged WHERE errors <> ''
