-- uses: stage_weights
SELECT
    athlete_id,
    first(weight_lbs ORDER BY logged_date, weight_lbs) AS start_weight,
    min(logged_date) AS start_date,
    last(weight_lbs ORDER BY logged_date, weight_lbs) AS current_weight
FROM stage_weights
GROUP BY ALL
