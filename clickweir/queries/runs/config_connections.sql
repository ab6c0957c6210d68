SELECT config_id, event_struct_layout, event_namespace, event_hub, event_storage_account,
       event_container_name, event_folder_location, event_consumer_group, kv_scope, secret_url
FROM load_configs JOIN connection_configs ON env = environment_name AND db_name = conn_name
