-- uses: csv_records, newest_loaded_files
SELECT
    unnest([
        'raw_workout_log', 'raw_weight_log', 'stg_workout_log', 'stg_weight_log',
        'fct_daily_weight', 'fct_workout_session', 'fct_pr_tracker'
    ]) AS relation,
    unnest([raw_sets, raw_readings, set_count, readings, readings, sessions, sessions]) AS row_count
FROM (
    SELECT
        count(*) FILTER (WHERE table_name = 'workout_log') AS raw_sets,
        count(*) FILTER (WHERE table_name = 'weight_log') AS raw_readings,
        count(*) FILTER (WHERE is_set) AS set_count,
        count(date || weight_lbs) FILTER (WHERE table_name = 'weight_log') AS readings,
        count(DISTINCT (
            athlete_id, trim(date), lower(trim(day_type, ' ')), lower(trim(exercise, ' ')), lower(trim(side, ' '))
        )) FILTER (WHERE is_set) AS sessions
    FROM (
        SELECT *, table_name = 'workout_log' AND date || exercise || set_number IS NOT NULL AS is_set
        FROM csv_records
        SEMI JOIN newest_loaded_files USING (upload_id, table_name)
    )
)
