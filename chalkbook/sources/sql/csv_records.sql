-- uses: csv_values
SELECT
    table_name, upload_id, athlete_id, record_no,
    max(raw_value) FILTER (WHERE column_name = 'date') AS date,
    max(raw_value) FILTER (WHERE column_name = 'day_type') AS day_type,
    max(raw_value) FILTER (WHERE column_name = 'exercise') AS exercise,
    max(raw_value) FILTER (WHERE column_name = 'side') AS side,
    max(raw_value) FILTER (WHERE column_name = 'set_number') AS set_number,
    max(raw_value) FILTER (WHERE column_name = 'weight_lbs') AS weight_lbs,
    max(raw_value) FILTER (WHERE column_name = 'reps') AS reps
FROM csv_values
JOIN log_uploads USING (upload_id)
GROUP BY ALL
