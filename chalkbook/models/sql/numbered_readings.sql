-- uses: stage_weights
-- Means are rounded in whole cents, because decimals would be divided in floating point.
SELECT
    athlete_id, row_no, logged_date, weight_lbs,
    (sign(total) * ((abs(total * 200)::BIGINT + taken) // (2 * taken)) * 0.01)::DECIMAL(6, 2)
        AS weight_7day_avg_lbs,
    (weight_lbs - previous)::DECIMAL(6, 2) AS weight_change_lbs
FROM (
    SELECT
        *,
        row_number() OVER in_order AS row_no,
        sum(weight_lbs) OVER (in_order ROWS 6 PRECEDING) AS total,
        count(*) OVER (in_order ROWS 6 PRECEDING) AS taken,
        lag(weight_lbs) OVER in_order AS previous
    FROM stage_weights
    WINDOW in_order AS (PARTITION BY athlete_id ORDER BY logged_date, weight_lbs)
)
