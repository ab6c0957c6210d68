-- Each manifest line with each source file that it selects.
-- uses: manifest_lines, file_facts
SELECT manifest_id, line_number, kind, file_path, size_bytes
FROM manifest_lines JOIN file_facts USING (table_name)
WHERE container = 'source' AND folder_date::VARCHAR BETWEEN start_date AND end_date
UNION ALL
SELECT manifest_id, line_number, kind, file_path, size_bytes
FROM manifest_lines JOIN file_facts USING (event_namespace, event_hub)
WHERE container = 'source' AND date_fields GLOB date_pattern
