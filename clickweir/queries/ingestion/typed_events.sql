-- Events with their typed keys.
-- uses: raw_events
WITH forms(keys, form) AS (VALUES
    (['e'], 'se|ue|pv'),
    (['dtm', 'stm'], '[0-9]{1,13}'),
    (['se_va'], '-?[0-9]+(\.[0-9]+)?'),
    (['res', 'vp', 'ds'], '[0-9]{1,5}x[0-9]{1,5}'),
    (['cd', 'vid'], '[0-9]{1,9}'),
    (['cookie', 'f_pdf', 'f_qt', 'f_realp', 'f_wma', 'f_dir', 'f_fla', 'f_java', 'f_gears', 'f_ag'],
     '0|1')
), sent AS (
    SELECT message_key, event_index, unnest(map_entries(params), recursive := true) FROM raw_events
), judged AS (
    SELECT *, coalesce(regexp_full_match(value, form), true) AS fits
    FROM sent LEFT JOIN (SELECT unnest(keys) AS key, form FROM forms) USING (key)
    WHERE value <> ''
), gathered AS (
    SELECT message_key, event_index,
           map_from_entries(list({'k': key, 'v': value}) FILTER (fits)) AS k,
           list(key) FILTER (NOT fits) AS ill_formed
    FROM judged GROUP BY ALL
)
SELECT raw_events.*,
       CASE k['e'] WHEN 'se' THEN 'struct' WHEN 'ue' THEN 'unstruct' WHEN 'pv' THEN 'page_view' END
           AS event,
       k['eid'] AS event_id, k['aid'] AS app_id, k['p'] AS platform, k['tv'] AS tracker_version,
       k['uid'] AS user_id, k['duid'] AS domain_userid, k['tz'] AS os_timezone, k['lang'] AS lang,
       date_trunc('second', enqueued_time) AS collector_tstamp,
       epoch_ms(k['dtm']::BIGINT) AS device_created_tstamp,
       epoch_ms(k['stm']::BIGINT) AS device_sent_tstamp,
       k['se_ca'] AS se_category, k['se_ac'] AS se_action, k['se_la'] AS se_label,
       k['se_va']::DOUBLE AS se_value,
       string_split(k['res'], 'x')[1]::INT AS screen_width,
       string_split(k['res'], 'x')[2]::INT AS screen_height,
       list_sort(list_distinct(list_concat(ill_formed, [n FOR n IN ['e', 'eid'] IF k[n] IS NULL])))
           AS invalid_keys
FROM raw_events LEFT JOIN gathered USING (message_key, event_index)
