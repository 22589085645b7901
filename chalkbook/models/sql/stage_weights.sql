SELECT athlete_id, date AS logged_date, weight_lbs
FROM weight_log
WHERE date IS NOT NULL AND weight_lbs IS NOT NULL
