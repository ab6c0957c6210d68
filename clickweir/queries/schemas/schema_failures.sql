-- The failing top-level fields of entity data under its own and its latest schema, found by
-- walking the data and the schema side by side.
-- uses: entities, resolved_schemas, latest_schemas
WITH RECURSIVE cases AS (
    SELECT schema_uri, data FROM entities
    UNION SELECT latest_uri, data FROM entities JOIN latest_schemas USING (schema_uri)
), nodes(schema_uri, data, top_field, node, rules) AS (
    SELECT schema_uri, data, NULL::VARCHAR, data, json_schema::JSON
    FROM cases JOIN resolved_schemas USING (schema_uri)
    UNION ALL
    SELECT schema_uri, data, coalesce(top_field, name), child, CASE
        WHEN json_type(node) = 'ARRAY' THEN json_extract(rules, '$.items')
        ELSE coalesce(
            json_extract(rules, '$.properties.*')[list_position(json_keys(rules, '$.properties'), name)],
            json_extract(rules, '$.additionalProperties')) END
    FROM (SELECT *, unnest(json_keys(node)) AS name,
                 unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
          FROM nodes WHERE json_type(rules) = 'OBJECT')
), described AS (
    SELECT *, node ->> '$' AS text, CASE json_type(node)
        WHEN 'VARCHAR' THEN ['string'] WHEN 'DOUBLE' THEN ['number']
        WHEN 'BIGINT' THEN ['integer', 'number'] WHEN 'UBIGINT' THEN ['integer', 'number']
        ELSE [lower(json_type(node))] END AS kinds
    FROM nodes
), failures AS (
    SELECT schema_uri, data, top_field FROM described
    WHERE rules::VARCHAR = 'false'
       OR (json_exists(rules, '$.type')
           AND NOT list_has_any(kinds, list_append(rules ->> '$.type[*]', rules ->> '$.type')))
       OR (json_exists(rules, '$.enum') AND NOT list_contains(json_extract(rules, '$.enum[*]'), node))
       OR (kinds[-1] = 'string' AND (
           length(text) < (rules ->> '$.minLength')::INT OR length(text) > (rules ->> '$.maxLength')::INT
           OR NOT regexp_matches(text, rules ->> '$.pattern')))
       OR (kinds[-1] = 'number' AND (
           try_cast(text AS DOUBLE) < (rules ->> '$.minimum')::DOUBLE
           OR try_cast(text AS DOUBLE) > (rules ->> '$.maximum')::DOUBLE))
    UNION
    SELECT schema_uri, data, coalesce(top_field, name)
    FROM (SELECT *, unnest(rules ->> '$.required[*]') AS name FROM described WHERE kinds = ['object'])
    WHERE NOT list_contains(json_keys(node), name)
)
SELECT schema_uri, data, string_agg(top_field, ',' ORDER BY top_field) AS failed_fields
FROM failures GROUP BY ALL
