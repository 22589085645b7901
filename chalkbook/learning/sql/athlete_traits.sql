-- uses: stage_sets
SELECT
    athlete_id,
    count(DISTINCT logged_date) / count(DISTINCT date_trunc('week', logged_date)) AS days_per_week,
    count(*) / count(DISTINCT logged_date) AS sets_per_day,
    count(*) FILTER (WHERE reps BETWEEN 5 AND 8) / count(*) AS in_range_share,
    count(*) FILTER (WHERE weight_lbs = 0) / count(*) AS bodyweight_share
FROM stage_sets
GROUP BY ALL
