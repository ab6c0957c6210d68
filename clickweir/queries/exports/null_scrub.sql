WITH words AS (
    SELECT line_id, len(string_split(coalesce(line, ''), ':null')) - 1 AS replaced,
           regexp_extract_all(replace(coalesce(line, ''), ':null', ':""'),
                              '[\pL\p{Nd}_]+|[^\pL\p{Nd}_]+') AS pieces
    FROM event_lines
)
SELECT line_id, coalesce(array_to_string([p FOR p IN pieces IF p <> 'null'], ''), '') AS scrubbed,
       replaced::INT AS replaced, len([p FOR p IN pieces IF p = 'null'])::INT AS deleted
FROM words
