-- uses: stage_sets
SELECT
    athlete_id, logged_date, day_type, logged.exercise, side,
    bool_or(planned.exercise IS NOT NULL) AS in_plan,
    bool_or(per_side IS TRUE) AS is_unilateral,
    coalesce(min(planned_sets), 2) AS expected_sets,
    count(*) AS sets_completed,
    count(*) = coalesce(min(planned_sets), 2) AS completed_all_sets,
    bool_and(reps BETWEEN coalesce(rep_low, 5) AND coalesce(rep_high, 8)) AS all_sets_in_rep_range
FROM stage_sets logged
LEFT JOIN exercise_plan planned ON planned.exercise = logged.exercise
GROUP BY ALL
