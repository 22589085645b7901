-- uses: workout_sessions
SELECT
    *,
    lag(total_volume_lbs) OVER series AS prev_best_volume_lbs,
    lead(logged_date) OVER series AS beaten_on,
    (beaten_on - logged_date)::INTEGER AS days_stood
FROM (
    SELECT athlete_id, logged_date, day_type, exercise, side, total_volume_lbs
    FROM workout_sessions
    WHERE total_volume_lbs IS NOT NULL
    QUALIFY (total_volume_lbs <= max(total_volume_lbs) OVER (
        PARTITION BY athlete_id, exercise, side ORDER BY logged_date, day_type NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
WINDOW series AS (PARTITION BY athlete_id, exercise, side ORDER BY logged_date, day_type NULLS LAST)
