-- uses: checked_events, entity_columns
WITH arrays AS (
    SELECT message_key, event_index, name, list(data ORDER BY entity_index) AS items
    FROM entity_columns WHERE starts_with(name, 'contexts_') GROUP BY ALL
), wide AS (
    SELECT message_key, event_index, map_from_entries(list({'k': name, 'v': items} ORDER BY name)) AS c
    FROM arrays GROUP BY ALL
)
SELECT event_namespace, event_hub, partition_id, message_offset, event_index,
       coalesce(array_to_string(map_keys(c), ','), '') AS context_columns,
       len(c['contexts_com_example_page_1'])::INT AS page_count,
       c['contexts_com_example_page_1'][-1] ->> '$.page_category' AS last_page_category,
       c['contexts_org_example_tracker_mobile_context_1'][1] ->> '$.carrier' AS carrier,
       (c['contexts_org_example_tracker_client_session_1'][1] ->> '$.sessionIndex')::BIGINT
           AS client_session_index,
       c['contexts_org_example_tracker_client_session_1'][1] ->> '$.previousSessionId'
           AS previous_session_id,
       (c['contexts_com_example_payment_1'][1] ->> '$.amount')::DOUBLE AS payment_amount,
       (c['contexts_com_example_payment_2'][1] ->> '$.cents')::BIGINT AS payment_cents,
       (c['contexts_net_example_ad_partner_offerslot_1'][1] ->> '$.paid')::BOOLEAN AS offer_paid
FROM checked_events LEFT JOIN wide USING (message_key, event_index)
WHERE is_good
