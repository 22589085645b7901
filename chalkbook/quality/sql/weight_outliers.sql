-- uses: stage_weights
SELECT
    *,
    count(*) OVER same_month AS month_readings,
    median(weight_lbs::DECIMAL(6, 3)) OVER same_month AS month_median_lbs
FROM stage_weights
WINDOW same_month AS (PARTITION BY athlete_id, date_trunc('month', logged_date))
QUALIFY month_readings >= 5 AND abs(weight_lbs - month_median_lbs) * 10 > abs(month_median_lbs)
