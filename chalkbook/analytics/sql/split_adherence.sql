-- uses: stage_sets
WITH span_days AS (
    SELECT athlete_id, first_date + unnest(generate_series(0, last_date - first_date))::INTEGER AS logged_date
    FROM (
        SELECT athlete_id, min(logged_date) AS first_date, max(logged_date) AS last_date
        FROM stage_sets
        GROUP BY ALL
    )
),
schedule AS (
    SELECT
        *,
        unnest(['pull', 'push', 'legs', 'abs']) AS day_type,
        list_contains(unnest([[1, 5], [2, 6], [3], [1, 3, 5]]), isodow(logged_date)) AS planned
    FROM span_days
)
SELECT
    athlete_id, day_type,
    count(*) FILTER (WHERE planned) AS planned_days,
    count(trained) FILTER (WHERE planned) AS kept_days,
    count(*) FILTER (WHERE planned AND trained IS NULL) AS missed_days,
    count(trained) FILTER (WHERE NOT planned) AS off_plan_days
FROM schedule
LEFT JOIN (
    SELECT DISTINCT athlete_id, logged_date, day_type, true AS trained FROM stage_sets
) USING (athlete_id, logged_date, day_type)
GROUP BY ALL
