-- Each stored file with its length, its digest and what its path says.
WITH split AS (
    SELECT *, string_split(file_path, '/') AS s, CASE
        WHEN regexp_full_match(file_path, '[^/]+/[^/]+/[0-9]+/[0-9]{4}(/[0-9]{2}){5}\.avro') THEN 'archive'
        WHEN regexp_full_match(file_path, '(?s)[^/]+/[^/]+/[0-9]{4}-[0-9]{2}-[0-9]{2}/.+')
             AND try_cast(s[3] AS DATE) IS NOT NULL THEN 'extract'
        ELSE 'other' END AS layout
    FROM stored_files
)
SELECT * EXCLUDE (s), octet_length(content) AS size_bytes, sha256(content) AS digest,
       CASE layout WHEN 'extract' THEN s[1] || '/' || s[2] END AS table_name,
       CASE layout WHEN 'archive' THEN s[1] END AS event_namespace,
       CASE layout WHEN 'archive' THEN s[2] END AS event_hub,
       CASE layout WHEN 'archive' THEN try_cast(s[3] AS BIGINT) END AS partition_id,
       CASE layout WHEN 'archive' THEN array_to_string(s[4:6], '/') END AS date_fields,
       CASE layout WHEN 'archive'
           THEN try_strptime(array_to_string(s[4:], '/'), '%Y/%m/%d/%H/%M/%S.avro') END AS capture_time,
       CASE layout WHEN 'extract' THEN try_cast(s[3] AS DATE) ELSE capture_time::DATE END AS folder_date
FROM split
