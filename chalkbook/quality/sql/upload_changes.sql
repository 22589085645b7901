-- uses: csv_scan
WITH files AS (
    SELECT
        upload_id, athlete_id,
        lag(upload_id) OVER (PARTITION BY athlete_id ORDER BY uploaded_at, upload_id) AS previous_upload_id
    FROM log_uploads
    WHERE workout_csv IS NOT NULL
),
records AS (
    SELECT upload_id, [date, day_type, exercise, side, set_number, weight_lbs, reps] AS fields, count(*) AS copies
    FROM csv_scan
    GROUP BY ALL
),
kept AS (
    SELECT files.upload_id, sum(least(newer.copies, older.copies)) AS kept_rows
    FROM files
    JOIN records newer ON newer.upload_id = files.upload_id
    JOIN records older ON older.upload_id = files.previous_upload_id AND older.fields = newer.fields
    GROUP BY ALL
),
sizes AS (SELECT upload_id, sum(copies) AS size FROM records GROUP BY ALL)
SELECT
    files.*,
    coalesce(kept_rows, 0)::BIGINT AS rows_kept,
    coalesce(newer.size, 0)::BIGINT - rows_kept AS rows_added,
    coalesce(older.size, 0)::BIGINT - rows_kept AS rows_removed
FROM files
LEFT JOIN kept USING (upload_id)
LEFT JOIN sizes newer USING (upload_id)
LEFT JOIN sizes older ON older.upload_id = files.previous_upload_id
