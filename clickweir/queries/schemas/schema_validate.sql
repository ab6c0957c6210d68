-- uses: entities, resolved_schemas, schema_failures
SELECT event_namespace, event_hub, partition_id, message_offset, event_index, source_key,
       entity_index, schema_uri,
       CASE WHEN json_schema IS NULL THEN 'schema_not_found'
            WHEN failed_fields IS NULL THEN 'valid' ELSE 'schema_violation' END AS outcome,
       coalesce(failed_fields, '') AS failed_fields
FROM entities
LEFT JOIN resolved_schemas USING (schema_uri)
LEFT JOIN schema_failures USING (schema_uri, data)
