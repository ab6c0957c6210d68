-- The usable progress reports, typed.
WITH documents AS MATERIALIZED (
    SELECT report_id, try_cast(report AS JSON) AS r FROM progress_reports
)
SELECT report_id, r ->> '$.id' AS stream_id, r ->> '$.runId' AS stream_run_id,
       try_cast(r ->> '$.batchId' AS BIGINT) AS batch_id,
       CASE json_type(r, '$.name') WHEN 'VARCHAR' THEN r ->> '$.name' END AS stream_name,
       try_cast(r ->> '$.timestamp' AS TIMESTAMP) AS trigger_time,
       try_cast(r ->> '$.numInputRows' AS BIGINT) AS input_rows,
       try_cast(r ->> '$.inputRowsPerSecond' AS DOUBLE) AS input_rate,
       try_cast(r ->> '$.processedRowsPerSecond' AS DOUBLE) AS processed_rate,
       try_cast(r ->> '$.durationMs.addBatch' AS BIGINT) AS add_batch_ms,
       try_cast(r ->> '$.durationMs.triggerExecution' AS BIGINT) AS trigger_ms,
       r ->> '$.sink.description' AS sink_description, json_extract(r, '$.sources[*]') AS sources
FROM documents
WHERE json_type(r, '$.id') = 'VARCHAR' AND json_type(r, '$.runId') = 'VARCHAR'
  AND json_type(r, '$.batchId') IN ('BIGINT', 'UBIGINT') AND trigger_time IS NOT NULL
