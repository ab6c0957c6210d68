-- uses: entities, resolved_schemas
SELECT schema_uri, field_name,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'integer'
                 WHEN 'UBIGINT' THEN 'integer' ELSE lower(kind) END AS json_type,
       json_schema IS NOT NULL AS schema_known,
       count(*) AS entities, min(enqueued_time) AS first_seen, max(enqueued_time) AS last_seen
FROM (SELECT *, unnest(json_keys(data)) AS field_name, unnest(json_type(data, '$.*')) AS kind
      FROM entities)
LEFT JOIN (SELECT *, json_keys(json_schema, '$.properties') AS declared FROM resolved_schemas)
    USING (schema_uri)
WHERE list_contains(declared, field_name) IS NOT TRUE
GROUP BY ALL
