-- uses: day_totals
SELECT
    athlete_id, logged_date, volume_lbs AS day_volume_lbs,
    (sum(volume_lbs) OVER (in_order RANGE 6 PRECEDING))::DECIMAL(27, 2) AS volume_7d_lbs,
    (sum(volume_lbs) OVER (in_order RANGE 27 PRECEDING))::DECIMAL(27, 2) AS volume_28d_lbs,
    CASE WHEN volume_28d_lbs > 0 AND logged_date - min(logged_date) OVER in_order >= 27 THEN
        4 * volume_7d_lbs::DOUBLE / volume_28d_lbs::DOUBLE
    END AS load_ratio
FROM day_totals
WINDOW in_order AS (PARTITION BY athlete_id ORDER BY logged_date - DATE '2025-01-01')
