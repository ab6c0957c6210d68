-- The registry row that serves each URI.
SELECT *, coalesce(list_bool_or([
    starts_with(split_part(schema_uri[6:], '/', 1), prefix) FOR prefix IN vendor_prefixes]), false)
    AS prefix_match
FROM schema_registry
QUALIFY row_number() OVER (PARTITION BY schema_uri ORDER BY prefix_match DESC, priority, repository) = 1
