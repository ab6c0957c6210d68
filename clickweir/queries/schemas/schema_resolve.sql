-- uses: entities, resolved_schemas
SELECT schema_uri, count(*) AS entities, min(enqueued_time) AS first_seen,
       max(enqueued_time) AS last_seen, repository, priority, prefix_match
FROM entities LEFT JOIN resolved_schemas USING (schema_uri)
GROUP BY ALL
