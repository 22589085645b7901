-- uses: session_report
SELECT
    athlete_id, exercise_label,
    unnest(['max_weight', 'total_volume', 'total_reps', 'sets_completed']) AS metric,
    point_no, date,
    unnest([max_weight, total_volume, total_reps, sets_completed])::DECIMAL(27, 2) AS metric_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, exercise_label ORDER BY row_no) AS point_no
    FROM session_report
)
