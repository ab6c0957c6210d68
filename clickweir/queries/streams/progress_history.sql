-- uses: usable_reports, reported_offsets
SELECT * EXCLUDE (report_id, sources),
       (SELECT sum(end_offset - start_offset)::BIGINT FROM reported_offsets o
        WHERE o.report_id = r.report_id) AS offsets_advanced
FROM usable_reports r
QUALIFY row_number() OVER (PARTITION BY stream_id, stream_run_id, batch_id
                           ORDER BY input_rows DESC NULLS LAST, report_id) = 1
