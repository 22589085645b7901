-- uses: stage_sets
SELECT
    athlete_id,
    count(*) FILTER (WHERE days_back BETWEEN 0 AND 27) AS recent_days,
    (min(days_back) FILTER (WHERE days_back >= 0))::INTEGER AS idle_days,
    NOT bool_or(days_back BETWEEN -28 AND -1) AS dropped_out
FROM (SELECT DISTINCT athlete_id, DATE '2025-12-03' - logged_date AS days_back FROM stage_sets)
GROUP BY ALL
HAVING recent_days > 0
