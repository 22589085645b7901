-- uses: stage_weights
WITH points AS (
    SELECT athlete_id, logged_date, median(weight_lbs::DECIMAL(6, 3))::DOUBLE AS day_weight_lbs
    FROM stage_weights
    GROUP BY ALL
)
SELECT own.*, ahead.day_weight_lbs AS actual_lbs
FROM points own
LEFT JOIN points ahead ON ahead.athlete_id = own.athlete_id AND ahead.logged_date = own.logged_date + 14
WHERE own.logged_date > DATE '2025-09-30'
