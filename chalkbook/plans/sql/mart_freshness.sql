-- uses: stage_sets, stream_stage_sets
SELECT
    athlete_id,
    count(*) AS view_sets,
    max(logged_date) AS view_last_date,
    count(*) FILTER (WHERE entry_id IS NULL) AS mart_sets,
    max(logged_date) FILTER (WHERE entry_id IS NULL) AS mart_last_date,
    count(entry_id) > 0 AS is_behind
FROM (FROM stage_sets UNION ALL BY NAME FROM stream_stage_sets)
GROUP BY ALL
