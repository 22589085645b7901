-- uses: stage_sets
SELECT
    athlete_id, logged_date, day_type, exercise, side, set_number,
    count(*) AS copies,
    count(*) FILTER (WHERE copy_no = 1) AS versions,
    coalesce(sum(set_volume_lbs) FILTER (WHERE copy_no > 1), 0)::DECIMAL(27, 2) AS surplus_volume_lbs
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY athlete_id, logged_date, day_type, exercise, side, set_number, weight_lbs, reps
        ) AS copy_no
    FROM stage_sets
)
GROUP BY ALL
HAVING count(*) > 1
