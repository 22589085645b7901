-- uses: stage_sets
SELECT
    athlete_id, logged_date,
    count(*) AS set_count,
    coalesce(sum(set_volume_lbs), 0)::DECIMAL(27, 2) AS volume_lbs,
    coalesce(sum(reps) FILTER (WHERE weight_lbs = 0), 0)::BIGINT AS bodyweight_reps
FROM stage_sets
GROUP BY ALL
