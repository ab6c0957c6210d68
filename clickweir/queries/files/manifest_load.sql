-- uses: manifest_lines, selections
SELECT l.*, CASE WHEN is_valid THEN coalesce(files, 0) END AS files,
       CASE WHEN is_valid THEN coalesce(total_bytes, 0) END AS total_bytes
FROM manifest_lines l
LEFT JOIN (SELECT manifest_id, line_number, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes
           FROM selections GROUP BY ALL) USING (manifest_id, line_number)
