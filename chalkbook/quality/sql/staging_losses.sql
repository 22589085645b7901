SELECT
    athlete_id, 'workout_log' AS table_name,
    count(*) AS raw_rows,
    count(*) - count(date) AS no_date,
    count(date) FILTER (WHERE exercise IS NULL) AS no_exercise,
    count(date) FILTER (WHERE exercise IS NOT NULL AND set_number IS NULL) AS no_set_number,
    0 AS no_weight,
    count(date) FILTER (WHERE exercise IS NOT NULL AND set_number IS NOT NULL) AS staged_rows
FROM workout_log
GROUP BY athlete_id
UNION ALL
SELECT
    athlete_id, 'weight_log', count(*), count(*) - count(date), 0, 0,
    count(date) FILTER (WHERE weight_lbs IS NULL),
    count(date) FILTER (WHERE weight_lbs IS NOT NULL)
FROM weight_log
GROUP BY athlete_id
