-- uses: newest_loaded_files
SELECT
    athlete_id,
    count(DISTINCT upload_id) AS upload_count,
    max(upload_id) FILTER (WHERE table_name = 'workout_log') AS workout_upload_id,
    coalesce(max(rows_loaded) FILTER (WHERE table_name = 'workout_log'), 0) AS workout_rows,
    max(upload_id) FILTER (WHERE table_name = 'weight_log') AS weight_upload_id,
    coalesce(max(rows_loaded) FILTER (WHERE table_name = 'weight_log'), 0) AS weight_rows
FROM log_uploads
LEFT JOIN newest_loaded_files USING (upload_id, athlete_id)
GROUP BY ALL
