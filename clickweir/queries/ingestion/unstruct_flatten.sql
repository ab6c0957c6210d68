-- uses: checked_events, entity_columns
WITH custom AS (
    SELECT *, replace(name, 'unstruct_event_', '') AS kind
    FROM entity_columns WHERE starts_with(name, 'unstruct_event_')
)
SELECT event_namespace, event_hub, partition_id, message_offset, event_index, name AS event_column,
       CASE kind WHEN 'org_example_tracker_screen_view_1' THEN data ->> '$.id' END AS screen_id,
       CASE kind WHEN 'org_example_tracker_screen_view_1' THEN data ->> '$.name' END AS screen_name,
       CASE kind WHEN 'org_example_tracker_application_background_1'
           THEN data ->> '$.backgroundIndex' END::BIGINT AS background_index,
       CASE kind WHEN 'com_example_page_1' THEN data ->> '$.tag' END AS page_tag,
       CASE kind WHEN 'com_example_page_1' THEN data ->> '$.values.page_name' END AS page_name
FROM checked_events LEFT JOIN custom USING (message_key, event_index)
WHERE is_good
