-- The good events of each config's hubs.
-- uses: checked_events, config_connections
SELECT config_id, enqueued_time
FROM checked_events
JOIN (SELECT DISTINCT config_id, event_namespace, event_hub FROM config_connections)
    USING (event_namespace, event_hub)
WHERE is_good
