-- uses: typed_records, load_logs
SELECT * EXCLUDE (upload_id)
FROM typed_records
SEMI JOIN (FROM load_logs WHERE status = 'loaded') USING (upload_id, table_name)
UNION ALL BY NAME SELECT 'workout_log' AS table_name, * FROM workout_log
UNION ALL BY NAME SELECT 'weight_log' AS table_name, * FROM weight_log
