-- uses: landed
WITH payments AS (
    SELECT se_property AS payment_ref, min(collector_tstamp) AS submitted_at, max(se_value) AS amount
    FROM landed WHERE se_action = 'pay_submit' AND se_property <> '' GROUP BY ALL
)
SELECT payments.*, collector_tstamp IS NOT NULL AS answered, collector_tstamp AS answered_at,
       se_label AS result_label
FROM payments LEFT JOIN (FROM landed WHERE se_action = 'pay_result') ON se_property = payment_ref
    AND collector_tstamp BETWEEN submitted_at - INTERVAL 10 MINUTE AND submitted_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY payment_ref ORDER BY collector_tstamp, se_label NULLS LAST) = 1
