-- The manifest lines that are not skipped, with their defaults.
WITH lines AS (
    SELECT manifest_id, kind, unnest(string_split(content, e'\n')) AS text,
           generate_subscripts(string_split(content, e'\n'), 1)::INT AS line_number
    FROM copy_manifests
), judged AS (
    SELECT *, [nullif(trim(field, e' \t\r'), '') FOR field IN string_split(text, ',')] AS f,
           [coalesce(f[2], '2024-01-31'), coalesce(f[3], '9999-12-31')] AS dates,
           kind = 'table' AND f[1] IS NOT NULL
               AND [try_cast(d AS DATE)::VARCHAR FOR d IN dates] IS NOT DISTINCT FROM dates AS is_table,
           kind = 'archive' AND f[1] IS NOT NULL AND f[2] IS NOT NULL AND regexp_full_match(
               concat(f[3], ',', f[4], ',', f[5]), '([0-9]{4})?,([0-9]{2})?,([0-9]{2})?') AS is_archive
    FROM lines WHERE trim(text, e' \t\r') <> ''
)
SELECT manifest_id, line_number, kind, is_table OR is_archive AS is_valid,
       CASE WHEN is_table THEN f[1] END AS table_name,
       CASE WHEN is_table THEN dates[1] END AS start_date,
       CASE WHEN is_table THEN dates[2] END AS end_date,
       CASE WHEN is_archive THEN f[1] END AS event_namespace,
       CASE WHEN is_archive THEN f[2] END AS event_hub,
       CASE WHEN is_archive THEN concat_ws('/', coalesce(f[3], '*'), coalesce(f[4], '*'),
                                           coalesce(f[5], '*')) END AS date_pattern
FROM judged
