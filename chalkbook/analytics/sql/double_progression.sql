-- uses: session_totals
-- The advice that follows from sessions as they were logged.
WITH weighed AS (
    SELECT *, quantile_disc(max_weight_lbs, 0.5) OVER (
        PARTITION BY athlete_id, exercise, side ORDER BY logged_date, day_type NULLS LAST ROWS 4 PRECEDING
    ) AS usual
    FROM session_totals
    WHERE max_weight_lbs IS NOT NULL AND min_reps IS NOT NULL
),
rises AS (
    SELECT *, max_weight_lbs - lag(max_weight_lbs) OVER series AS rise, lead(true) OVER series AS has_next
    FROM weighed
    WHERE least(max_weight_lbs, usual) <= 0 OR (max_weight_lbs <= 3 * usual AND usual <= 3 * max_weight_lbs)
    WINDOW series AS (PARTITION BY athlete_id, exercise, side ORDER BY logged_date, day_type NULLS LAST)
),
latest AS (
    SELECT
        *,
        least(5, min(rise) FILTER (WHERE rise > 0) OVER (PARTITION BY athlete_id, exercise, side)) AS step,
        coalesce(planned_sets, if(exercise = 'incline chest press', 1, 2)) AS wanted_sets,
        coalesce(rep_low, 5) AS low,
        coalesce(rep_high, 8) AS high
    FROM rises
    LEFT JOIN exercise_plan USING (exercise)
)
SELECT
    athlete_id, exercise, side, logged_date AS last_date, max_weight_lbs AS last_weight_lbs, min_reps AS last_fewest_reps,
    CASE
        WHEN max_reps < low THEN 'drop_weight'
        WHEN min_reps < high THEN 'add_reps'
        WHEN sets_completed < wanted_sets THEN 'add_set'
        ELSE 'add_weight'
    END AS advice,
    CASE advice
        WHEN 'add_weight' THEN max_weight_lbs + step
        WHEN 'drop_weight' THEN if(max_weight_lbs > 0, greatest(max_weight_lbs - step, 0), max_weight_lbs - step)
        ELSE max_weight_lbs
    END::DECIMAL(7, 2) AS target_weight_lbs,
    CASE advice WHEN 'add_reps' THEN greatest(min_reps + 1, low) WHEN 'add_set' THEN high ELSE low END AS target_reps,
    if(advice = 'add_set', sets_completed + 1, least(sets_completed, wanted_sets)) AS target_sets
FROM latest
WHERE has_next IS NULL
