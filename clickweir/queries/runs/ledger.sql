-- The run ledger with UTC times.
SELECT COLUMNS(lambda name: name NOT LIKE '%timestamp'), make_timestamp(epoch_us(COLUMNS('timestamp$')))
FROM run_ledger
