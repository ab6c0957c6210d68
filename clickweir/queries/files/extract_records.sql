-- Every record of every extract. Covers CSV in which only the note is quoted.
-- uses: file_facts
WITH files AS (
    SELECT file_path, table_name, folder_date AS extract_date, file_path LIKE '%.csv' AS is_csv,
           regexp_split_to_array(try(decode(content)), '\r?\n') AS lines
    FROM file_facts
    WHERE container = 'source' AND layout = 'extract' AND regexp_matches(file_path, '\.(csv|json)$')
), lines AS MATERIALIZED (
    SELECT * EXCLUDE (lines), try_cast(text AS JSON) AS document
    FROM (SELECT *, unnest(lines) AS text, generate_subscripts(lines, 1) AS number FROM files)
    WHERE text <> '' AND (number > 1 OR NOT is_csv)
), cells AS (
    SELECT *, CASE
        WHEN NOT is_csv THEN json_extract_string(
            document, ['record_id', 'account_ref', 'amount', 'status', 'updated_at', 'note'])
        WHEN regexp_full_match(text, '([^,"]*,){5}([^,"]*|"([^"]|"")*")') THEN [
            nullif(cell, '') FOR cell IN list_append(string_split(text, ',')[:5],
                replace(regexp_extract(text, '^(?:[^,]*,){5}"?(.*?)"?$', 1), '""', '"'))]
        END AS c
    FROM lines
), judged AS (
    SELECT *, coalesce(regexp_full_match(c[1], '-?[0-9]+'), false)
        AND (c[3] IS NULL OR try_cast(c[3] AS DECIMAL(12, 2)) IS NOT NULL)
        AND (c[5] IS NULL OR try_strptime(c[5], '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS is_sound,
        CASE WHEN is_sound THEN c END AS v
    FROM cells
)
SELECT file_path, table_name, extract_date, is_sound, v[1]::BIGINT AS record_id, v[2] AS account_ref,
       v[3]::DECIMAL(12, 2) AS amount, v[4] AS status, v[5]::TIMESTAMP AS updated_at, v[6] AS note
FROM judged
