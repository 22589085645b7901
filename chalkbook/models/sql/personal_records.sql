-- uses: workout_sessions
SELECT
    athlete_id, logged_date, exercise, side, max_weight_lbs,
    max(max_weight_lbs) OVER earlier AS prev_best_weight_lbs,
    total_volume_lbs,
    max(total_volume_lbs) OVER earlier AS prev_best_volume_lbs,
    total_reps,
    rank() OVER heaviest_first AS weight_rank,
    prev_best_weight_lbs IS NULL OR (max_weight_lbs > prev_best_weight_lbs) IS TRUE AS is_weight_pr,
    coalesce(max_weight_lbs - prev_best_weight_lbs, max_weight_lbs * 0)::DECIMAL(7, 2) AS weight_pr_increase_lbs
FROM workout_sessions
WINDOW
    earlier AS (
        PARTITION BY athlete_id, exercise, side ORDER BY logged_date, day_type NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    heaviest_first AS (
        PARTITION BY athlete_id, exercise, side ORDER BY max_weight_lbs DESC NULLS FIRST, logged_date
    )
