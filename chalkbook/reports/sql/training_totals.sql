-- uses: stage_sets
SELECT
    athlete_id,
    count(DISTINCT logged_date) AS total_sessions,
    coalesce(sum(set_volume_lbs), 0)::DECIMAL(27, 2) AS total_volume
FROM stage_sets
GROUP BY ALL
