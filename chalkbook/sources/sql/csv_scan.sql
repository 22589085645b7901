-- uses: csv_records
SELECT * EXCLUDE (table_name) FROM csv_records WHERE table_name = 'workout_log'
