WITH RECURSIVE pairs AS (
    SELECT DISTINCT 'user:' || nullif(user_id, '') AS a, 'device:' || nullif(domain_userid, '') AS b
    FROM landed_events
), links AS (
    SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reach AS (
    SELECT a AS node, a AS other FROM links WHERE a IS NOT NULL
    UNION
    SELECT node, b FROM reach JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT split_part(node, ':', 1) AS id_type, node[strpos(node, ':') + 1:] AS id_value,
       min(other) AS identity_id, count(*) FILTER (other LIKE 'user:%') AS users,
       count(*) FILTER (other LIKE 'device:%') AS devices
FROM reach GROUP BY node
