-- uses: stream_stage_sets, fed_readings
SELECT *
FROM (
    SELECT
        athlete_id, logged_date,
        count(*) AS set_count,
        coalesce(sum(set_volume_lbs), 0)::DECIMAL(27, 2) AS volume_lbs
    FROM stream_stage_sets
    GROUP BY ALL
)
LEFT JOIN (
    SELECT athlete_id, logged_date, weight_lbs AS body_weight_lbs, entered_at AS weighed_at
    FROM fed_readings
    QUALIFY row_number() OVER (PARTITION BY athlete_id, logged_date ORDER BY entered_at, entry_id) = 1
) USING (athlete_id, logged_date)
