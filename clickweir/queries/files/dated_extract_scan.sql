-- uses: extract_records, selections
SELECT * FROM extract_records SEMI JOIN selections USING (file_path)
