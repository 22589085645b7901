-- uses: newest_sound_files, load_workout_log
WITH stored AS (SELECT athlete_id, count(*) AS old_rows, sum(reps) AS old_reps FROM workout_log GROUP BY ALL),
uploaded AS (SELECT athlete_id, sum(reps) AS new_reps FROM load_workout_log GROUP BY ALL)
SELECT
    athlete_id,
    CASE WHEN upload_id IS NULL THEN 'kept' WHEN old_rows IS NULL THEN 'added' ELSE 'replaced' END AS outcome,
    upload_id,
    coalesce(old_rows, 0) AS rows_before,
    coalesce(record_count, old_rows) AS rows_after,
    coalesce(if(upload_id IS NULL, old_reps, new_reps), 0)::BIGINT AS reps_after
FROM stored
FULL JOIN (FROM newest_sound_files WHERE table_name = 'workout_log') USING (athlete_id)
LEFT JOIN uploaded USING (athlete_id)
