-- uses: stage_sets
SELECT athlete_id, logged_date, exercise, side, max(weight_lbs) AS max_weight_lbs
FROM stage_sets
GROUP BY ALL
