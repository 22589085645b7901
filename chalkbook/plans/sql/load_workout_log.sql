-- uses: typed_records, newest_sound_files
SELECT * EXCLUDE (upload_id, table_name)
FROM typed_records
SEMI JOIN newest_sound_files USING (upload_id, table_name)
WHERE table_name = 'workout_log'
