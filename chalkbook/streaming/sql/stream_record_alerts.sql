-- uses: stage_sets, stream_stage_sets
SELECT
    entry_id, athlete_id, entered_at, logged_date, exercise, side, weight_lbs,
    max(weight_lbs) OVER (
        PARTITION BY athlete_id, exercise, side ORDER BY entered_at NULLS FIRST, entry_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS prev_best_weight_lbs,
    coalesce(weight_lbs - prev_best_weight_lbs, 0)::DECIMAL(7, 2) AS increase_lbs
FROM (FROM stage_sets UNION ALL BY NAME FROM stream_stage_sets)
WHERE weight_lbs IS NOT NULL
QUALIFY entry_id IS NOT NULL AND (weight_lbs <= prev_best_weight_lbs) IS NOT TRUE
