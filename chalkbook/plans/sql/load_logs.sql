-- uses: checked_files
SELECT
    own.upload_id, own.athlete_id, own.table_name,
    CASE
        WHEN own.table_name = 'weight_log' AND NOT workout.sound THEN 'skipped'
        WHEN own.sound THEN 'loaded'
        ELSE 'failed'
    END AS status,
    if(status = 'loaded', own.record_count, 0) AS rows_loaded
FROM checked_files own
JOIN checked_files workout ON workout.upload_id = own.upload_id AND workout.table_name = 'workout_log'
