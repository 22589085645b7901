-- uses: session_progress
SELECT
    exercise,
    least(rest, 15)::INTEGER AS rest_days,
    count(*) AS session_count,
    count(*) FILTER (WHERE made_progress) AS progressed_count,
    avg(made_progress::INTEGER) AS progress_rate
FROM (
    SELECT *, logged_date - lag(logged_date) OVER series AS rest
    FROM session_progress
    WINDOW series AS (PARTITION BY athlete_id, exercise, side ORDER BY logged_date, day_type NULLS LAST)
)
WHERE prev_weight IS NOT NULL
GROUP BY ALL
