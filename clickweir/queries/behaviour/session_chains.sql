WITH RECURSIVE parents AS (
    SELECT session_id, min(previous_session_id) FILTER (
        previous_session_id NOT IN (session_id, '')
        AND previous_session_id IN (SELECT session_id FROM landed_events)) AS parent_session_id
    FROM landed_events WHERE session_id <> '' GROUP BY session_id
), descendants AS (
    SELECT session_id, session_id AS root_session_id, 0::BIGINT AS depth
    FROM parents WHERE parent_session_id IS NULL
    UNION ALL
    SELECT parents.session_id, root_session_id, depth + 1
    FROM descendants JOIN parents ON parent_session_id = descendants.session_id
)
SELECT * FROM parents LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY root_session_id) AS chain_sessions FROM descendants)
    USING (session_id)
