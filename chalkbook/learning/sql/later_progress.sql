-- uses: session_progress
SELECT athlete_id, logged_date, day_type, exercise, side, made_progress
FROM session_progress
WHERE prev_sets IS NOT NULL AND logged_date > DATE '2025-09-30'
