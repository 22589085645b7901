-- uses: typed_records, checked_files
WITH files AS (
    SELECT
        upload_id, table_name, uploaded_at,
        row_number() OVER in_order AS file_no,
        lead(upload_id) OVER in_order AS next_id,
        lead(uploaded_at) OVER in_order AS next_at
    FROM checked_files
    WHERE table_name = 'workout_log' AND sound
    WINDOW in_order AS (PARTITION BY athlete_id ORDER BY uploaded_at, upload_id)
),
held AS (SELECT *, count(*) AS copies FROM typed_records JOIN files USING (upload_id, table_name) GROUP BY ALL),
runs AS (
    SELECT *, file_no - rank() OVER (
        PARTITION BY athlete_id, date, day_type, exercise, side, set_number, weight_lbs, reps, copies ORDER BY file_no
    ) AS run
    FROM held
)
SELECT
    athlete_id, date, day_type, exercise, side, set_number, weight_lbs, reps, copies,
    first(upload_id ORDER BY file_no) AS from_upload_id,
    min(uploaded_at) AS valid_from,
    last(next_id ORDER BY file_no) AS to_upload_id,
    last(next_at ORDER BY file_no) AS valid_to
FROM runs
GROUP BY athlete_id, date, day_type, exercise, side, set_number, weight_lbs, reps, copies, run
