-- uses: stage_sets
SELECT
    exercise,
    row_number() OVER (PARTITION BY exercise ORDER BY weight_lbs DESC, logged_date, athlete_id)::INTEGER AS place,
    athlete_id, weight_lbs AS best_weight_lbs, logged_date AS achieved_on,
    count(*) OVER (PARTITION BY exercise) AS athlete_count
FROM (
    SELECT *
    FROM stage_sets
    WHERE weight_lbs > 0 AND reps > 0
    QUALIFY row_number() OVER (PARTITION BY exercise, athlete_id ORDER BY weight_lbs DESC, logged_date) = 1
)
QUALIFY place <= 10
