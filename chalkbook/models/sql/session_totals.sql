-- uses: stage_sets
SELECT
    athlete_id, logged_date, day_type, exercise, side,
    count(*) AS sets_completed,
    count(weight_lbs) AS weighed_sets,
    sum(reps)::BIGINT AS total_reps,
    sum(weight_lbs)::DECIMAL(16, 2) AS weight_sum_lbs,
    sum(set_volume_lbs)::DECIMAL(27, 2) AS total_volume_lbs,
    max(weight_lbs) AS max_weight_lbs,
    min(reps) AS min_reps,
    max(reps) AS max_reps
FROM stage_sets
GROUP BY ALL
