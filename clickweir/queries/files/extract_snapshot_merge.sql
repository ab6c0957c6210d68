-- uses: extract_records
SELECT table_name, record_id, updated_at, extract_date, amount, status, note, account_ref
FROM extract_records WHERE is_sound
QUALIFY row_number() OVER (PARTITION BY table_name, record_id ORDER BY
    updated_at DESC NULLS LAST, extract_date DESC, amount DESC NULLS LAST, status DESC NULLS LAST,
    note DESC NULLS LAST, account_ref DESC NULLS LAST) = 1
