-- uses: day_totals, stage_weights
WITH weekly AS (
    SELECT
        athlete_id,
        date_trunc('week', logged_date)::DATE AS week_start,
        count(set_count) AS training_days,
        coalesce(sum(set_count), 0)::BIGINT AS set_count,
        coalesce(sum(volume_lbs), 0)::DECIMAL(27, 2) AS volume_lbs,
        (
            sign(sum(weight_lbs)) * 0.01
            * ((abs(sum(weight_lbs) * 200)::BIGINT + count(weight_lbs)) // (2 * count(weight_lbs)))
        )::DECIMAL(6, 2) AS avg_weight_lbs
    FROM (FROM day_totals UNION ALL BY NAME FROM stage_weights)
    GROUP BY ALL
)
SELECT
    own.*,
    (own.volume_lbs - coalesce(earlier.volume_lbs, 0))::DECIMAL(28, 2) AS volume_change_lbs,
    (own.avg_weight_lbs - earlier.avg_weight_lbs)::DECIMAL(7, 2) AS weight_change_lbs
FROM weekly own
LEFT JOIN weekly earlier ON earlier.athlete_id = own.athlete_id AND earlier.week_start = own.week_start - 7
