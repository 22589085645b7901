-- uses: day_totals
WITH gaps AS (
    SELECT *, logged_date - lag(logged_date) OVER (PARTITION BY athlete_id ORDER BY logged_date) AS gap
    FROM day_totals
)
SELECT
    athlete_id, block_no,
    min(logged_date) AS first_date,
    max(logged_date) AS last_date,
    count(*) AS training_days,
    sum(set_count)::BIGINT AS set_count,
    sum(volume_lbs)::DECIMAL(27, 2) AS volume_lbs,
    first(gap ORDER BY logged_date)::INTEGER AS layoff_days
FROM (
    SELECT *, 1 + count(*) FILTER (WHERE gap > 14) OVER (PARTITION BY athlete_id ORDER BY logged_date) AS block_no
    FROM gaps
)
GROUP BY ALL
