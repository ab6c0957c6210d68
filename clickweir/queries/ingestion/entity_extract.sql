-- uses: entities
SELECT event_namespace, event_hub, partition_id, message_offset, event_index, source_key,
       entity_index, parts[1] AS vendor, parts[2] AS entity_name, parts[3] AS schema_format,
       split_part(parts[4], '-', 1)::INT AS model, split_part(parts[4], '-', 2)::INT AS revision,
       split_part(parts[4], '-', 3)::INT AS addition, len(json_keys(data))::INT AS field_count
FROM (SELECT *, string_split(schema_uri[6:], '/') AS parts FROM entities)
