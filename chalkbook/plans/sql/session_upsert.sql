-- uses: stage_sets, stream_stage_sets
SELECT
    athlete_id, logged_date, day_type, exercise, side,
    CASE count(entry_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS outcome,
    count(*) AS sets_completed,
    sum(reps)::BIGINT AS total_reps,
    max(weight_lbs) AS max_weight_lbs,
    (
        sign(sum(weight_lbs)) * 0.01
        * ((abs(sum(weight_lbs) * 200)::BIGINT + count(weight_lbs)) // (2 * count(weight_lbs)))
    )::DECIMAL(7, 2) AS avg_weight_lbs,
    sum(set_volume_lbs)::DECIMAL(27, 2) AS total_volume_lbs,
    bool_and(reps BETWEEN 5 AND 8) AS all_sets_in_rep_range
FROM (FROM stage_sets UNION ALL BY NAME FROM stream_stage_sets)
GROUP BY ALL
