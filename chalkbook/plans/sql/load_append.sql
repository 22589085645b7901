SELECT * FROM workout_log
UNION ALL
SELECT * EXCLUDE (entry_id, entered_at) FROM workout_feed
