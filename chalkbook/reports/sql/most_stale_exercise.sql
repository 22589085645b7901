-- uses: session_progress
SELECT DISTINCT ON (athlete_id) *
FROM (
    SELECT
        athlete_id,
        concat(exercise, ' (' || side || ')') AS most_stale,
        (DATE '2025-12-31' - max(logged_date))::INTEGER AS most_stale_days
    FROM session_progress
    WHERE gained_weight_or_reps
    GROUP BY ALL
)
ORDER BY athlete_id, most_stale_days DESC, most_stale
