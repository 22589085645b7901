-- uses: load_logs
-- The winners when a failed workout file makes its upload skip the weight file.
SELECT upload_id, athlete_id, table_name, rows_loaded
FROM load_logs
JOIN log_uploads USING (upload_id, athlete_id)
WHERE status = 'loaded'
QUALIFY row_number() OVER (PARTITION BY athlete_id, table_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
