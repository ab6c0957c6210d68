-- uses: extract_records
WITH ranked AS (
    SELECT table_name, record_id, extract_date, dense_rank() OVER (PARTITION BY table_name, record_id
        ORDER BY updated_at NULLS FIRST, amount NULLS FIRST, status NULLS FIRST, note NULLS FIRST,
                 account_ref NULLS FIRST) AS version
    FROM extract_records WHERE is_sound
), compared AS (
    SELECT r.table_name, r.record_id, r.extract_date, sign(max(r.version) - max(earlier.version)) AS change
    FROM ranked r LEFT JOIN ranked earlier ON earlier.table_name = r.table_name
        AND earlier.record_id = r.record_id AND earlier.extract_date < r.extract_date
    GROUP BY ALL
)
SELECT table_name, extract_date, count(*) FILTER (change IS NULL) AS new_records,
       count(*) FILTER (change = 1) AS changed_records, count(*) FILTER (change = 0) AS unchanged_records,
       count(*) FILTER (change = -1) AS outdated_records
FROM compared GROUP BY ALL
