WITH entries AS (
    SELECT
        *,
        entered_at - INTERVAL 30 MINUTE > lag(entered_at) OVER (PARTITION BY athlete_id ORDER BY entered_at)
            AS follows_pause
    FROM (SELECT DISTINCT * FROM workout_feed)
)
SELECT
    athlete_id,
    min(entered_at) AS started_at,
    max(entered_at) AS ended_at,
    count(*) AS entry_count,
    coalesce(sum(weight_lbs * reps), 0)::DECIMAL(27, 2) AS volume_lbs
FROM (
    SELECT *, count(*) FILTER (WHERE follows_pause) OVER (PARTITION BY athlete_id ORDER BY entered_at) AS visit
    FROM entries
)
GROUP BY athlete_id, visit
