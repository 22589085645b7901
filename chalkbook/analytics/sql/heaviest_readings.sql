-- uses: stage_weights
SELECT athlete_id, logged_date, max(weight_lbs) AS body_weight_lbs, logged_date AS weighed_on
FROM stage_weights
GROUP BY ALL
