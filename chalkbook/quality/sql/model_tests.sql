-- uses: stage_sets, stage_weights, workout_sessions
SELECT *, rows_failing = 0 AS passed
FROM (
    SELECT
        unnest(['day_type_listed', 'side_listed', 'set_number_planned', 'weight_valid', 'reps_valid'])
            AS test_name,
        count(*) AS rows_tested,
        unnest([
            count(*) FILTER (WHERE day_type IS NULL OR day_type NOT IN ('pull', 'push', 'legs', 'abs')),
            count(*) FILTER (WHERE side NOT IN ('left', 'right')),
            count(*) FILTER (WHERE set_number < 1 OR set_number > expected_sets),
            count(*) FILTER (WHERE weight_lbs IS NULL OR weight_lbs < 0),
            count(*) FILTER (WHERE reps IS NULL OR reps < 1)
        ]) AS rows_failing
    FROM stage_sets
    UNION ALL
    SELECT 'one_reading_per_day', count(*), count(*) FILTER (WHERE alike > 1)
    FROM (SELECT count(*) OVER (PARTITION BY athlete_id, logged_date) AS alike FROM stage_weights)
    UNION ALL
    SELECT 'one_session_per_day', count(*), count(*) FILTER (WHERE alike > 1)
    FROM (
        SELECT count(*) OVER (PARTITION BY athlete_id, logged_date, exercise, side) AS alike FROM workout_sessions
    )
)
