-- uses: stream_workout_sessions
SELECT
    athlete_id, exercise, side, day_type,
    count(*) AS total_sessions,
    max(if(progressed, logged_date, NULL)) AS last_progress_date,
    (DATE '2026-01-28' - max(if(progressed, logged_date, NULL)))::INTEGER AS days_since_progress
FROM (
    SELECT
        *,
        lag(max_weight_lbs) OVER series IS NULL
            OR max_weight_lbs > lag(max_weight_lbs) OVER series
            OR total_reps > lag(total_reps) OVER series
            OR sets_completed > lag(sets_completed) OVER series AS progressed
    FROM stream_workout_sessions
    WINDOW series AS (PARTITION BY athlete_id, exercise, side ORDER BY logged_date, day_type NULLS LAST)
)
GROUP BY ALL
