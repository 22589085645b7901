-- uses: stage_sets
SELECT
    athlete_id,
    row_number() OVER (
        PARTITION BY athlete_id
        ORDER BY logged_date DESC, exercise, side NULLS LAST, set_number, day_type NULLS LAST,
            weight_lbs NULLS LAST, reps NULLS LAST
    ) AS row_no,
    logged_date::VARCHAR AS date, day_type, exercise, side, set_number, weight_lbs, reps,
    set_volume_lbs AS volume
FROM stage_sets
