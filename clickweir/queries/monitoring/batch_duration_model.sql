-- uses: progress_history
WITH fits AS (
    SELECT stream_id, count(*) AS batches, count(*) >= 3 AND count(DISTINCT input_rows) > 1 AS fits,
           count(DISTINCT add_batch_ms) > 1 AS varies,
           regr_intercept(add_batch_ms, input_rows) AS intercept,
           regr_slope(add_batch_ms, input_rows) AS slope, regr_r2(add_batch_ms, input_rows) AS r2
    FROM progress_history WHERE input_rows > 0 AND add_batch_ms IS NOT NULL GROUP BY stream_id
)
SELECT stream_id, batches, CASE WHEN fits THEN intercept END AS fixed_ms,
       CASE WHEN fits THEN slope END AS ms_per_row, CASE WHEN fits AND varies THEN r2 END AS r_squared
FROM fits
