-- uses: typed_records, newest_loaded_files
WITH winners AS (
    SELECT upload_id, athlete_id, table_name, uploaded_at FROM newest_loaded_files JOIN log_uploads USING (upload_id, athlete_id)
),
given AS (
    SELECT 'workout_log' AS table_name, * FROM (FROM workout_log UNION ALL BY NAME SELECT DISTINCT * FROM workout_feed)
    UNION ALL BY NAME
    SELECT 'weight_log' AS table_name, * FROM (FROM weight_log UNION ALL BY NAME SELECT DISTINCT * FROM weight_feed)
),
kept AS (
    SELECT given.* FROM given LEFT JOIN winners USING (athlete_id, table_name)
    WHERE uploaded_at IS NULL OR entered_at > uploaded_at
    UNION ALL BY NAME
    FROM typed_records SEMI JOIN winners USING (upload_id, table_name)
),
kept_sessions AS (
    SELECT
        athlete_id, date, lower(trim(day_type, ' ')) AS kind, lower(trim(exercise, ' ')) AS lift,
        lower(trim(side, ' ')) AS limb, max(weight_lbs) AS weight, sum(weight_lbs * reps::DECIMAL(20)) AS volume
    FROM kept
    WHERE date IS NOT NULL AND exercise IS NOT NULL AND set_number IS NOT NULL
    GROUP BY ALL
),
standings AS (
    SELECT *, max(weight) OVER (
        PARTITION BY athlete_id, lift, limb ORDER BY date, kind NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS best
    FROM kept_sessions
),
facts AS (
    SELECT athlete_id FROM given
    UNION ALL BY NAME SELECT athlete_id FROM log_uploads
    UNION ALL BY NAME SELECT athlete_id, table_name AS file_of, upload_id FROM winners
    UNION ALL BY NAME SELECT athlete_id, table_name AS row_of, date || weight_lbs AS weighed FROM kept
    UNION ALL BY NAME SELECT athlete_id, volume, best IS NULL OR (weight > best) IS TRUE AS is_record FROM standings
)
SELECT
    athlete_id,
    max(upload_id) FILTER (WHERE file_of = 'workout_log') AS workout_upload_id,
    max(upload_id) FILTER (WHERE file_of = 'weight_log') AS weight_upload_id,
    count(*) FILTER (WHERE row_of = 'workout_log') AS workout_rows,
    count(*) FILTER (WHERE row_of = 'weight_log') AS weight_rows,
    count(weighed) FILTER (WHERE row_of = 'weight_log') AS reading_count,
    count(is_record) AS session_count,
    count(*) FILTER (WHERE is_record) AS record_count,
    coalesce(sum(volume), 0)::DECIMAL(27, 2) AS total_volume_lbs
FROM facts
GROUP BY ALL
