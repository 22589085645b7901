SELECT DISTINCT entry_id, athlete_id, entered_at, date AS logged_date, weight_lbs
FROM weight_feed
WHERE date IS NOT NULL AND weight_lbs IS NOT NULL
