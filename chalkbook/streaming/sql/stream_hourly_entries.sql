SELECT
    date_trunc('hour', entered_at) AS hour_start,
    count(*) AS delivery_count,
    count(DISTINCT entry_id) AS entry_count,
    count(DISTINCT athlete_id) AS athlete_count,
    count(DISTINCT entry_id) FILTER (WHERE date < entered_at::DATE) AS backdated_count,
    count(DISTINCT entry_id) FILTER (WHERE date IS NULL OR exercise IS NULL OR set_number IS NULL)
        AS unusable_count
FROM workout_feed
GROUP BY ALL
