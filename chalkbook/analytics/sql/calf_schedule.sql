-- uses: stage_sets
WITH span_days AS (
    SELECT athlete_id, first_date + unnest(generate_series(0, last_date - first_date))::INTEGER AS logged_date
    FROM (SELECT athlete_id, min(logged_date) AS first_date, max(logged_date) AS last_date FROM stage_sets GROUP BY ALL)
),
calf_days AS (
    SELECT DISTINCT athlete_id, logged_date, true AS trained FROM stage_sets WHERE regexp_matches(exercise, 'calf|calves')
)
SELECT
    athlete_id,
    count(*) FILTER (WHERE planned) AS planned_days,
    count(trained) FILTER (WHERE planned) AS kept_days,
    count(*) FILTER (WHERE planned AND trained IS NULL) AS missed_days,
    count(trained) FILTER (WHERE NOT planned) AS off_plan_days
FROM (SELECT *, dayname(logged_date) IN ('Wednesday', 'Saturday') AS planned FROM span_days)
LEFT JOIN calf_days USING (athlete_id, logged_date)
GROUP BY ALL
