-- uses: workout_sessions
SELECT
    athlete_id,
    date_trunc('month', logged_date)::DATE AS month_start,
    count(*) AS session_count,
    count(*) FILTER (WHERE sets_completed < expected_sets) AS short_sessions,
    count(*) FILTER (WHERE sets_completed = expected_sets) AS complete_sessions,
    count(*) FILTER (WHERE sets_completed > expected_sets) AS extra_sessions,
    count(*) FILTER (WHERE total_reps IS NULL) AS unrated_sessions,
    count(*) FILTER (WHERE all_sets_in_rep_range) AS in_range_sessions,
    count(*) FILTER (WHERE all_sets_in_rep_range AND completed_all_sets) / count(*) AS on_target_share
FROM workout_sessions
GROUP BY ALL
