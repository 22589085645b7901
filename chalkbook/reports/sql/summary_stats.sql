-- uses: weight_endpoints, training_totals, most_stale_exercise
-- printf rounds by the exact binary value, and adding 0 drops the sign of a negative zero.
SELECT
    athlete_id,
    coalesce(start_weight, 0)::DOUBLE AS start_weight,
    coalesce(current_weight, 0)::DOUBLE AS current_weight,
    printf('%.1f', coalesce(current_weight::DOUBLE - start_weight::DOUBLE, 0))::DOUBLE + 0::DOUBLE
        AS weight_change,
    coalesce(total_sessions, 0) AS total_sessions,
    coalesce(total_volume, 0)::DOUBLE AS total_volume,
    coalesce(start_date::VARCHAR, '') AS start_date,
    coalesce(most_stale, '') AS most_stale,
    coalesce(most_stale_days, 0) AS most_stale_days
FROM training_totals
JOIN most_stale_exercise USING (athlete_id)
FULL JOIN weight_endpoints USING (athlete_id)
