-- uses: workout_sessions, session_upsert
WITH standing AS (
    SELECT
        outcome IS NOT NULL AS is_new, athlete_id, logged_date, day_type, exercise, side,
        max_weight_lbs AS weight,
        max(max_weight_lbs) OVER (
            PARTITION BY outcome IS NOT NULL, athlete_id, exercise, side ORDER BY logged_date, day_type NULLS LAST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS best,
        best IS NULL OR (weight > best) IS TRUE AS on_top
    FROM (FROM workout_sessions UNION ALL BY NAME FROM session_upsert)
)
SELECT
    athlete_id, logged_date, day_type, exercise, side,
    max(weight) FILTER (WHERE NOT is_new) AS old_weight,
    max(weight) FILTER (WHERE is_new) AS new_weight,
    max(best) FILTER (WHERE NOT is_new) AS old_best,
    max(best) FILTER (WHERE is_new) AS new_best,
    bool_or(on_top AND NOT is_new) AS was_record,
    bool_or(on_top AND is_new) AS is_record
FROM standing
GROUP BY athlete_id, logged_date, day_type, exercise, side
HAVING count(*) = 2 AND (old_weight IS DISTINCT FROM new_weight OR old_best IS DISTINCT FROM new_best)
