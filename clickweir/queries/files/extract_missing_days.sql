-- uses: file_facts
WITH delivered AS (
    SELECT table_name, folder_date AS day FROM file_facts
    WHERE container = 'source' AND layout = 'extract' AND size_bytes > 0
      AND regexp_matches(file_path, '\.(csv|json)$')
), missing AS (
    SELECT table_name, unnest(generate_series(min(day), DATE '2024-01-30', INTERVAL 1 DAY))::DATE AS day
    FROM delivered GROUP BY table_name
    EXCEPT FROM delivered
)
SELECT table_name, min(day) AS first_missing, max(day) AS last_missing, count(*)::INT AS missing_days,
       max(day) = DATE '2024-01-30' AS is_open
FROM (SELECT *, day - (row_number() OVER (PARTITION BY table_name ORDER BY day))::INT AS island
      FROM missing)
GROUP BY table_name, island
