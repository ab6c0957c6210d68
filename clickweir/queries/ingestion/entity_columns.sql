-- Each entity with the flat column that it belongs to and the fields that its schema declares.
-- uses: entities, resolved_schemas
SELECT message_key, event_index, entity_index, data,
       json_keys(json_schema, '$.properties') AS declared,
       CASE source_key WHEN 'co' THEN 'contexts_' ELSE 'unstruct_event_' END || regexp_replace(
           lower(regexp_replace(schema_uri, 'iglu:(.*)/[^/]*/0*([0-9]+)-.*', '\1/\2')),
           '[^a-z0-9]', '_', 'g') AS name
FROM entities JOIN resolved_schemas USING (schema_uri)
