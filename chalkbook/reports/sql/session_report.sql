-- uses: workout_sessions
SELECT
    athlete_id,
    row_number() OVER (
        PARTITION BY athlete_id ORDER BY logged_date, exercise, side NULLS LAST, day_type NULLS LAST
    ) AS row_no,
    logged_date::VARCHAR AS date, day_type, exercise, side,
    concat(exercise, ' (' || side || ')') AS exercise_label,
    max_weight_lbs AS max_weight, total_volume_lbs AS total_volume, total_reps, sets_completed
FROM workout_sessions
