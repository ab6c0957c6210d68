-- Covers values that print without an exponent.
-- uses: landed
SELECT array_to_string([regexp_replace(coalesce(cell, ''), '[\t\r\n]', ' ', 'g') FOR cell IN [
    strftime(collector_tstamp, '%Y-%m-%d %H:%M:%S.%g'), strftime(etl_tstamp, '%Y-%m-%d %H:%M:%S.%g'),
    event, event_id, app_id, platform, user_id, domain_userid,
    strftime(device_created_tstamp, '%Y-%m-%d %H:%M:%S.%g'), se_category, se_action, se_label,
    CASE WHEN isfinite(se_value) THEN se_value::VARCHAR END, session_index::VARCHAR, screen_name]],
    e'\t') AS line
FROM landed
