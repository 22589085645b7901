-- uses: stage_sets, workout_sessions
WITH by_set AS (
    SELECT
        (athlete_id, exercise, side) AS series,
        first(reps ORDER BY weight_lbs DESC, reps DESC NULLS LAST) AS best_weight_reps
    FROM stage_sets
    WHERE weight_lbs IS NOT NULL
    GROUP BY ALL
)
SELECT
    athlete_id, exercise, side,
    count(*) AS session_count,
    max(logged_date) AS last_date,
    max(max_weight_lbs) AS best_weight_lbs,
    first(logged_date ORDER BY max_weight_lbs DESC, logged_date) FILTER (WHERE max_weight_lbs IS NOT NULL)
        AS best_weight_date,
    max(best_weight_reps) AS best_weight_reps,
    max(total_volume_lbs) AS best_volume_lbs,
    first(logged_date ORDER BY total_volume_lbs DESC, logged_date) FILTER (WHERE total_volume_lbs IS NOT NULL)
        AS best_volume_date
FROM workout_sessions
LEFT JOIN by_set ON series = (athlete_id, exercise, side)
GROUP BY ALL
