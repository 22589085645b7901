-- uses: session_report
SELECT
    *,
    row_number() OVER (PARTITION BY athlete_id, day_type ORDER BY exercise_label) AS row_no,
    replace(exercise_label, '_', ' ') AS display_name
FROM (SELECT DISTINCT athlete_id, day_type, exercise_label FROM session_report)
WHERE day_type IN ('pull', 'push', 'legs', 'abs')
