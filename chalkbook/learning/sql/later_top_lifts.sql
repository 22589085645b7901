-- uses: top_lifts
SELECT
    athlete_id, exercise, side, logged_date,
    max_weight_lbs AS actual_lbs,
    lag(max_weight_lbs) OVER (PARTITION BY athlete_id, exercise, side ORDER BY logged_date) AS previous_lbs
FROM top_lifts
WHERE max_weight_lbs IS NOT NULL
QUALIFY previous_lbs IS NOT NULL AND logged_date > DATE '2025-09-30'
