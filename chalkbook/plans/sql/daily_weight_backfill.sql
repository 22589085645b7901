-- uses: stage_weights, fed_readings
SELECT
    athlete_id, logged_date, weight_lbs,
    (sign(total) * ((abs(total * 200)::BIGINT + taken) // (2 * taken)) * 0.01)::DECIMAL(6, 2)
        AS weight_7day_avg_lbs,
    (weight_lbs - previous)::DECIMAL(6, 2) AS weight_change_lbs
FROM (
    SELECT
        *,
        sum(weight_lbs) OVER (in_order ROWS 6 PRECEDING) AS total,
        count(*) OVER (in_order ROWS 6 PRECEDING) AS taken,
        lag(weight_lbs) OVER in_order AS previous
    FROM (FROM stage_weights UNION ALL BY NAME FROM fed_readings)
    WINDOW in_order AS (PARTITION BY athlete_id ORDER BY logged_date, weight_lbs)
)
