-- uses: file_facts, selections
SELECT file_path, event_namespace, event_hub, partition_id, folder_date, size_bytes, digest
FROM file_facts
WHERE container = 'source' AND file_path IN (SELECT file_path FROM selections WHERE kind = 'archive')
