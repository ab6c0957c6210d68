-- The keys co and ue_pr of every event that has them, with the entities that they claim to hold.
-- uses: raw_events
WITH documents AS MATERIALIZED (
    SELECT * EXCLUDE (params), try_cast(params[source_key] AS JSON) AS document
    FROM (SELECT *, unnest(['co', 'ue_pr']) AS source_key FROM raw_events)
    WHERE params[source_key] <> ''
), listed AS MATERIALIZED (
    SELECT * EXCLUDE (document), CASE
        WHEN source_key = 'ue_pr' THEN [json_extract(document, '$.data')]
        WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]')
    END AS items
    FROM documents
)
SELECT *, coalesce(NOT list_contains([
    coalesce(json_type(item, '$.data') = 'OBJECT' AND regexp_full_match(
        item ->> '$.schema', 'iglu:([A-Za-z0-9._-]+/){3}[0-9]{1,9}-[0-9]{1,9}-[0-9]{1,9}'), false)
    FOR item IN items], false), false) AS well_formed
FROM listed
