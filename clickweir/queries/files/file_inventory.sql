-- uses: file_facts
SELECT container, file_path, size_bytes, layout, table_name, event_namespace, event_hub,
       partition_id, folder_date, capture_time
FROM file_facts WHERE container IN ('source', 'replica')
