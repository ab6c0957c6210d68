SELECT event_namespace, event_hub, publisher,
       (sum(count(*)) OVER (PARTITION BY event_namespace, event_hub))::BIGINT AS hub_total,
       count(*) AS estimated_messages
FROM hub_messages WHERE publisher IS NOT NULL
GROUP BY event_namespace, event_hub, publisher
QUALIFY 50 * estimated_messages >= hub_total
