-- uses: session_progress
SELECT
    athlete_id, month_end,
    count(*) FILTER (WHERE waited <= 7) AS fresh_series,
    count(*) FILTER (WHERE waited BETWEEN 8 AND 14) AS warning_series,
    count(*) FILTER (WHERE waited > 14) AS stale_series,
    max(waited)::INTEGER AS longest_days
FROM (
    SELECT athlete_id, exercise, side, month_end, min(month_end - logged_date) AS waited
    FROM session_progress
    JOIN (
        SELECT last_day(DATE '2024-01-01' + to_months(step::INTEGER)) AS month_end FROM range(24) steps (step)
    ) ON logged_date <= month_end
    WHERE made_progress
    GROUP BY ALL
)
GROUP BY ALL
