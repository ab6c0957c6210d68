-- One row per entity.
-- uses: entity_lists
SELECT * EXCLUDE (items, item), item ->> '$.schema' AS schema_uri,
       json_extract(item, '$.data') AS data
FROM (SELECT *, unnest(items) AS item, unnest(range(len(items)))::INT AS entity_index
      FROM entity_lists WHERE well_formed)
