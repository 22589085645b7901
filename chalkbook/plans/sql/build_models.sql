-- uses: stage_sets, stage_weights, daily_weight, workout_sessions, personal_records
SELECT 'stg_workout_log' AS model, 'view' AS kind, count(*) AS row_count FROM stage_sets
UNION ALL SELECT 'stg_weight_log', 'view', count(*) FROM stage_weights
UNION ALL SELECT 'fct_daily_weight', 'table', count(*) FROM daily_weight
UNION ALL SELECT 'fct_workout_session', 'table', count(*) FROM workout_sessions
UNION ALL SELECT 'fct_pr_tracker', 'table', count(*) FROM personal_records
