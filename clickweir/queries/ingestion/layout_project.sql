-- Covers layouts whose types are those of the flat event and whose structs are not nested.
-- uses: checked_events, entity_columns
WITH good AS (SELECT * FROM checked_events WHERE is_good),
filled AS (
    SELECT name, count(*) AS filled FROM (
        UNPIVOT (SELECT COLUMNS(
            '^(event|event_id|app_id|platform|tracker_version|user_id|domain_userid|os_timezone|lang)$'
            '|_tstamp$|^se_|^screen_(width|height)$')::VARCHAR FROM good) ON COLUMNS(*))
    GROUP BY name
    UNION ALL
    SELECT name, count(DISTINCT (message_key, event_index))
    FROM entity_columns SEMI JOIN good USING (message_key, event_index) GROUP BY name
), layouts AS (
    SELECT DISTINCT event_struct_layout AS layout,
           regexp_extract_all(event_struct_layout, '\w+ \w+(<[^>]*>+)?') AS columns
    FROM load_configs WHERE event_struct_layout <> ''
), columns AS (
    SELECT layout, unnest(range(len(columns)))::INT AS ordinal, unnest(columns) AS ddl FROM layouts
)
SELECT layout, ordinal, split_part(ddl, ' ', 1) AS column_name,
       nullif(array_to_string(regexp_extract_all(ddl, '(\w+):', 1), ','), '') AS field_names,
       (SELECT count(*) FROM good) AS events, coalesce(filled, 0) AS filled
FROM columns LEFT JOIN filled ON name = split_part(ddl, ' ', 1)
