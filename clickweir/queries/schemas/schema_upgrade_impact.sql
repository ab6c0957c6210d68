-- uses: entities, resolved_schemas, latest_schemas, schema_failures
WITH judged AS (
    SELECT e.schema_uri, latest_uri,
           e.schema_uri IN (SELECT schema_uri FROM resolved_schemas) AND own.data IS NULL AS passes_own,
           latest.data IS NULL AS passes_latest
    FROM entities e JOIN latest_schemas USING (schema_uri)
    LEFT JOIN schema_failures own ON own.schema_uri = e.schema_uri AND own.data = e.data
    LEFT JOIN schema_failures latest ON latest.schema_uri = latest_uri AND latest.data = e.data
)
SELECT schema_uri, latest_uri,
       count(*) FILTER (passes_own AND passes_latest) AS pass_both,
       count(*) FILTER (passes_own AND NOT passes_latest) AS newly_failing,
       count(*) FILTER (NOT passes_own AND passes_latest) AS newly_passing,
       count(*) FILTER (NOT passes_own AND NOT passes_latest) AS fail_both
FROM judged GROUP BY ALL
