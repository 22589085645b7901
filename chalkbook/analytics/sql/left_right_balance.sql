-- uses: stage_sets
SELECT
    *,
    CASE WHEN left_volume_lbs > 0 AND right_volume_lbs > 0 THEN
        (right_volume_lbs - left_volume_lbs)::DOUBLE / greatest(left_volume_lbs, right_volume_lbs)::DOUBLE * 100
    END AS gap_pct
FROM (
    SELECT
        athlete_id, logged_date, exercise,
        count(*) FILTER (WHERE side = 'left') AS left_sets,
        count(*) FILTER (WHERE side = 'right') AS right_sets,
        max(weight_lbs) FILTER (WHERE side = 'left') AS left_weight_lbs,
        max(weight_lbs) FILTER (WHERE side = 'right') AS right_weight_lbs,
        (sum(set_volume_lbs) FILTER (WHERE side = 'left'))::DECIMAL(27, 2) AS left_volume_lbs,
        (sum(set_volume_lbs) FILTER (WHERE side = 'right'))::DECIMAL(27, 2) AS right_volume_lbs
    FROM stage_sets
    WHERE side IN ('left', 'right')
    GROUP BY ALL
)
