-- uses: stage_weights
SELECT
    athlete_id,
    logged_date + days_on::INTEGER AS calendar_date,
    count(*) FILTER (WHERE days_on = 0) AS day_readings,
    count(*) AS week_readings,
    (
        sign(sum(weight_lbs)) * ((abs(sum(weight_lbs) * 200)::BIGINT + count(*)) // (2 * count(*))) * 0.01
    )::DECIMAL(6, 2) AS week_avg_lbs
FROM (SELECT *, unnest(range(7)) AS days_on FROM stage_weights)
GROUP BY ALL
