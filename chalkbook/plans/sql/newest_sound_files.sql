-- uses: checked_files
-- The winners when each log is loaded on its own.
SELECT *
FROM checked_files
WHERE sound
QUALIFY row_number() OVER (PARTITION BY athlete_id, table_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
