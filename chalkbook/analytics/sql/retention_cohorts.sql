-- uses: stage_sets
WITH active AS (SELECT DISTINCT athlete_id, date_trunc('month', logged_date)::DATE AS trained_in FROM stage_sets),
followed AS (
    SELECT
        athlete_id,
        min(trained_in) AS cohort_month,
        unnest(generate_series(0, date_diff('month', min(trained_in), (SELECT max(trained_in) FROM active))))
            ::INTEGER AS months_since
    FROM active
    GROUP BY athlete_id
)
SELECT
    cohort_month, months_since,
    count(*) AS cohort_size,
    count(trained_in) AS active_athletes,
    count(trained_in) / count(*) AS retained_share
FROM followed
LEFT JOIN active
    ON active.athlete_id = followed.athlete_id AND trained_in = cohort_month + to_months(months_since)
GROUP BY ALL
