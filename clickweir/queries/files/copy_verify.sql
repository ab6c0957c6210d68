-- uses: file_facts
SELECT file_path,
       CASE WHEN r.digest IS NULL THEN 'missing' WHEN s.digest IS NULL THEN 'extra'
            WHEN s.content = r.content THEN 'ok' ELSE 'mismatch' END AS status,
       s.size_bytes AS source_bytes, r.size_bytes AS replica_bytes, s.digest AS source_digest,
       r.digest AS replica_digest, status IN ('missing', 'mismatch') AS source_remains
FROM (FROM file_facts WHERE container = 'source') s
FULL JOIN (FROM file_facts WHERE container = 'replica') r USING (file_path)
