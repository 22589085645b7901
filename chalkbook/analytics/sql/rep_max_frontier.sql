-- uses: stage_sets
WITH pairs AS (
    SELECT athlete_id, exercise, side, weight_lbs, reps, min(logged_date) AS first_date, count(*) AS set_count
    FROM stage_sets
    WHERE weight_lbs IS NOT NULL AND reps >= 1
    GROUP BY ALL
)
SELECT own.*
FROM pairs own
ANTI JOIN pairs better
    ON better.athlete_id = own.athlete_id AND better.exercise = own.exercise
    AND better.side IS NOT DISTINCT FROM own.side
    AND better.weight_lbs >= own.weight_lbs AND better.reps >= own.reps
    AND better.weight_lbs + better.reps > own.weight_lbs + own.reps
