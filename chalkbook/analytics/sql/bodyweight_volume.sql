-- uses: day_totals, heaviest_readings
SELECT
    athlete_id, logged_date, volume_lbs AS logged_volume_lbs, bodyweight_reps, body_weight_lbs,
    (volume_lbs + bodyweight_reps * coalesce(body_weight_lbs, 0))::DECIMAL(28, 2) AS adjusted_volume_lbs
FROM day_totals
ASOF LEFT JOIN heaviest_readings USING (athlete_id, logged_date)
