SELECT
    athlete_id, date AS logged_date,
    lower(trim(day_type, ' ')) AS day_type,
    lower(trim(exercise, ' ')) AS exercise,
    lower(trim(side, ' ')) AS side,
    set_number, weight_lbs, reps,
    lower(trim(exercise, ' ')) IN (
        'single arm row', 'preacher curl', 'lateral raise', 'tricep extension', 'calf raise'
    ) AS is_unilateral,
    if(lower(trim(exercise, ' ')) = 'incline chest press', 1, 2) AS expected_sets,
    (weight_lbs * reps)::DECIMAL(17, 2) AS set_volume_lbs
FROM workout_log
WHERE date IS NOT NULL AND exercise IS NOT NULL AND set_number IS NOT NULL
