-- uses: progress_history
WITH paired AS (
    SELECT *, lag(stream_run_id) OVER in_order AS run_before, lag(batch_id) OVER in_order AS batch_before
    FROM progress_history
    WINDOW in_order AS (PARTITION BY stream_id ORDER BY trigger_time, batch_id, stream_run_id)
)
SELECT stream_id, date_trunc('hour', trigger_time) AS hour_start, count(*) AS batches,
       coalesce(sum(input_rows), 0)::BIGINT AS input_rows,
       list(trigger_ms ORDER BY trigger_ms)[ceil(0.95 * count(trigger_ms))::BIGINT] AS p95_trigger_ms,
       1000 * coalesce(sum(input_rows) FILTER (trigger_ms IS NOT NULL), 0) / nullif(sum(trigger_ms), 0)
           AS rows_per_second,
       count(*) FILTER (stream_run_id <> run_before) AS restarts,
       coalesce(sum(batch_id - batch_before - 1) FILTER (batch_id > batch_before), 0)::BIGINT
           AS unsampled_batches
FROM paired GROUP BY 1, 2
