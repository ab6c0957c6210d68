-- uses: file_facts, selections
SELECT file_path, file_path IN (SELECT file_path FROM selections WHERE kind = 'table') AS selected,
       size_bytes, digest
FROM file_facts
WHERE container = CASE WHEN file_path IN (SELECT file_path FROM selections WHERE kind = 'table')
                       THEN 'source' ELSE 'replica' END
