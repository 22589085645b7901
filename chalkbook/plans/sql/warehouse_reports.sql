-- uses: weight_report, session_report, progress_report, summary_stats, stream_stage_sets
WITH live_log AS (
    SELECT
        athlete_id,
        row_number() OVER (
            PARTITION BY athlete_id ORDER BY logged_date DESC, exercise, side, set_number, day_type, weight_lbs, reps
        ) AS row_no,
        logged_date::VARCHAR AS date, day_type, exercise, side, set_number, weight_lbs, reps, set_volume_lbs AS volume
    FROM (FROM stage_sets UNION ALL BY NAME FROM stream_stage_sets)
),
exact_stats AS (
    SELECT summary_stats.* REPLACE (coalesce(training_totals.total_volume, 0) AS total_volume), 1 AS row_no
    FROM summary_stats
    LEFT JOIN training_totals USING (athlete_id)
)
SELECT
    athlete_id, report, row_no, date, day_type, exercise, side, exercise_label, set_number, weight_lbs, reps, volume,
    rolling_7d_avg, change, max_weight, total_volume, total_reps, sets_completed, last_progress_date, total_sessions,
    days_since_progress, start_weight, current_weight, weight_change, start_date, most_stale, most_stale_days
FROM (
    SELECT 'weight' AS report, * FROM weight_report
    UNION ALL BY NAME SELECT 'sessions' AS report, * FROM session_report
    UNION ALL BY NAME SELECT 'progress' AS report, * FROM progress_report
    UNION ALL BY NAME SELECT 'stats' AS report, * FROM exact_stats
    UNION ALL BY NAME SELECT 'log' AS report, * FROM live_log
)
