-- uses: csv_records, newest_sound_files
SELECT athlete_id, try_cast(trim(date) AS DATE) AS date, try_cast(weight_lbs AS DECIMAL(5, 2)) AS weight_lbs
FROM csv_records
SEMI JOIN newest_sound_files USING (upload_id, table_name)
WHERE table_name = 'weight_log'
