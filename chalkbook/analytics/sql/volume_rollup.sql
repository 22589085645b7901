-- uses: stage_sets
SELECT
    CASE grouping(month_start, day_type, exercise)
        WHEN 0 THEN 'exercise' WHEN 1 THEN 'day_type' WHEN 3 THEN 'month' ELSE 'total'
    END AS grain,
    month_start, day_type, exercise,
    count(*) AS set_count,
    count(DISTINCT athlete_id) AS athlete_count,
    count(DISTINCT (athlete_id, logged_date)) AS training_days,
    coalesce(sum(set_volume_lbs), 0)::DECIMAL(27, 2) AS volume_lbs
FROM (SELECT *, date_trunc('month', logged_date)::DATE AS month_start FROM stage_sets)
GROUP BY ROLLUP (month_start, day_type, exercise)
HAVING count(*) > 0
