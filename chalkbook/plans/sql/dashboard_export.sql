-- uses: weight_report, session_report, progress_report, summary_stats, set_log
SELECT athlete_id, report, count(*) AS record_count
FROM (
    SELECT athlete_id, 'weight' AS report FROM weight_report
    UNION ALL SELECT athlete_id, 'sessions' FROM session_report
    UNION ALL SELECT athlete_id, 'progress' FROM progress_report
    UNION ALL SELECT athlete_id, 'stats' FROM summary_stats
    UNION ALL SELECT athlete_id, 'log' FROM set_log
)
GROUP BY ALL
