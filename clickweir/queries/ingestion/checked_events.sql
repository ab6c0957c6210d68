-- Every event with its error codes and, if it is good, its entities in order.
-- uses: typed_events, entity_lists, entities, schema_validate
WITH errors AS (
    SELECT event_namespace, event_hub, partition_id, message_offset, event_index,
           CASE WHEN readable THEN 'invalid_field' ELSE 'malformed_payload' END AS code
    FROM typed_events WHERE invalid_keys <> []
    UNION SELECT event_namespace, event_hub, partition_id, message_offset, event_index, 'invalid_field'
    FROM entity_lists WHERE NOT well_formed
    UNION SELECT event_namespace, event_hub, partition_id, message_offset, event_index, outcome
    FROM schema_validate WHERE outcome <> 'valid'
), coded AS (
    SELECT * EXCLUDE (code), list(code ORDER BY code) AS codes FROM errors GROUP BY ALL
), lifted AS (
    SELECT message_key, event_index,
           first(data ->> '$.sessionId' ORDER BY entity_index) FILTER (source_key = 'co'
               AND starts_with(schema_uri, 'iglu:org.example.tracker/client_session/')) AS client_session_id,
           first(data ->> '$.name') FILTER (source_key = 'ue_pr'
               AND starts_with(schema_uri, 'iglu:org.example.tracker/screen_view/')) AS screen_name,
           first(data ->> '$.osType' ORDER BY entity_index) FILTER (source_key = 'co'
               AND starts_with(schema_uri, 'iglu:org.example.tracker/mobile_context/')) AS os_type
    FROM entities GROUP BY ALL
)
SELECT * EXCLUDE (params), codes IS NULL AS is_good,
       coalesce(array_to_string(codes, ','), '') AS error_codes
FROM typed_events
LEFT JOIN coded USING (event_namespace, event_hub, partition_id, message_offset, event_index)
LEFT JOIN lifted USING (message_key, event_index)
