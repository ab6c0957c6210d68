-- One row per event as a map of its keys; an unreadable message is one row without a map.
-- uses: log_messages
WITH documents AS MATERIALIZED (
    SELECT * EXCLUDE (body), try_cast(try(decode(body)) AS JSON) AS document FROM log_messages
), envelopes AS MATERIALIZED (
    SELECT * EXCLUDE (document), document ->> '$.schema' AS envelope,
           json_extract(document, '$.data[*]') AS items
    FROM documents
), judged AS (
    SELECT *, coalesce(
        regexp_full_match(envelope, 'iglu:org\.example\.tracker/payload_data/jsonschema/1-0-[34]')
        AND list_bool_and([
            json_type(item) = 'OBJECT' AND list_has_all(['VARCHAR'], json_type(item, '$.*'))
            FOR item IN items]),
        false) AS readable
    FROM envelopes
), numbered AS (
    SELECT *, unnest(CASE WHEN readable THEN range(len(items)) ELSE [-1] END)::INT AS event_index
    FROM judged
)
SELECT * EXCLUDE (envelope, items),
       CASE WHEN readable THEN right(envelope, 5) END AS payload_version,
       (CASE WHEN readable THEN items[event_index + 1] END)::MAP(VARCHAR, VARCHAR) AS params
FROM numbered
