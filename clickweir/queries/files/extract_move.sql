-- uses: file_facts, selections
SELECT file_path, CASE WHEN file_path IN (SELECT file_path FROM selections WHERE kind = 'table')
                       THEN 'destination' ELSE 'source' END AS location, size_bytes, digest
FROM file_facts WHERE container = 'source'
