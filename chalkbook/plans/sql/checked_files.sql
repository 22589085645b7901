-- uses: csv_records, csv_rejects
SELECT
    upload_id, athlete_id, uploaded_at, table_name,
    present AND (upload_id, table_name) NOT IN (SELECT (upload_id, table_name) FROM csv_rejects) AS sound,
    coalesce(record_count, 0) AS record_count
FROM (
    SELECT
        *,
        unnest(['workout_log', 'weight_log']) AS table_name,
        unnest([workout_csv IS NOT NULL, weight_csv IS NOT NULL]) AS present
    FROM log_uploads
)
LEFT JOIN (
    SELECT upload_id, table_name, count(*) AS record_count FROM csv_records GROUP BY ALL
) USING (upload_id, table_name)
