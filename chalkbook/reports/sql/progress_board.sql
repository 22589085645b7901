-- uses: progress_report
SELECT
    athlete_id, day_type,
    list_position(['pull', 'push', 'legs', 'abs'], day_type)::INTEGER AS group_no,
    row_number() OVER (PARTITION BY athlete_id, day_type ORDER BY row_no) AS item_no,
    replace(exercise_label, '_', ' ') AS display_name,
    last_progress_date, total_sessions, days_since_progress,
    CASE
        WHEN days_since_progress IS NULL THEN 'no_data'
        WHEN days_since_progress <= 7 THEN 'fresh'
        WHEN days_since_progress <= 14 THEN 'warning'
        ELSE 'stale'
    END AS urgency,
    CASE days_since_progress
        WHEN 0 THEN 'progressed today!'
        WHEN 1 THEN '1 day ago'
        ELSE coalesce(days_since_progress || ' days ago', 'no data yet')
    END AS caption,
    round(
        coalesce(days_since_progress, 0)::DOUBLE
        / greatest(max(days_since_progress) OVER (PARTITION BY athlete_id), 1) * 100
    )::INTEGER AS bar_pct
FROM progress_report
QUALIFY day_type IN ('pull', 'push', 'legs', 'abs')
