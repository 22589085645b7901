-- uses: top_lifts, heaviest_readings
SELECT
    top_lifts.*, body_weight_lbs, weighed_on,
    CASE WHEN body_weight_lbs > 0 THEN max_weight_lbs::DOUBLE / body_weight_lbs::DOUBLE END AS strength_ratio
FROM top_lifts
ASOF LEFT JOIN heaviest_readings USING (athlete_id, logged_date)
