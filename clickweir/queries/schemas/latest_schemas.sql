-- For each URI in use, the latest registered version of its model.
-- uses: entities, resolved_schemas
WITH uris AS (
    SELECT schema_uri, registered, regexp_replace(schema_uri, '[^/]*$', '') AS family,
           string_split(split_part(schema_uri, '/', 4), '-')::INT[] AS version
    FROM (SELECT DISTINCT schema_uri, false AS registered FROM entities
          UNION ALL SELECT schema_uri, true FROM resolved_schemas)
)
SELECT used.schema_uri,
       first(known.schema_uri ORDER BY known.version DESC, known.schema_uri) AS latest_uri
FROM uris used JOIN uris known ON used.family = known.family AND used.version[1] = known.version[1]
WHERE known.registered AND NOT used.registered
GROUP BY used.schema_uri
