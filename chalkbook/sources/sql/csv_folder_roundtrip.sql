SELECT * REPLACE (
    nullif(day_type, '') AS day_type, nullif(exercise, '') AS exercise, nullif(side, '') AS side
)
FROM workout_log
