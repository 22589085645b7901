-- uses: workout_sessions
SELECT
    athlete_id, logged_date, day_type, exercise, side, max_weight_lbs, total_reps, sets_completed,
    lag(max_weight_lbs) OVER series AS prev_weight,
    lag(total_reps) OVER series AS prev_reps,
    lag(sets_completed) OVER series AS prev_sets,
    (prev_weight IS NULL OR max_weight_lbs > prev_weight OR total_reps > prev_reps) IS TRUE
        AS gained_weight_or_reps,
    (gained_weight_or_reps OR sets_completed > prev_sets) IS TRUE AS made_progress
FROM workout_sessions
WINDOW series AS (PARTITION BY athlete_id, exercise, side ORDER BY logged_date, day_type NULLS LAST)
