-- uses: session_progress
SELECT
    athlete_id,
    row_number() OVER (
        PARTITION BY athlete_id ORDER BY day_type NULLS LAST, progressed_on NULLS LAST, exercise_label, exercise
    ) AS row_no,
    exercise, side, exercise_label, day_type,
    progressed_on::VARCHAR AS last_progress_date,
    total_sessions,
    (DATE '2025-12-31' - progressed_on)::INTEGER AS days_since_progress
FROM (
    SELECT
        athlete_id, exercise, side, day_type,
        concat(exercise, ' (' || side || ')') AS exercise_label,
        max(if(made_progress, logged_date, NULL)) AS progressed_on,
        count(*) AS total_sessions
    FROM session_progress
    GROUP BY ALL
)
