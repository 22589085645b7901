-- uses: stage_sets
SELECT
    exercise, athlete_id,
    (thirtieths * 100)::DOUBLE / 3000 AS one_rep_max_lbs,
    count(*) OVER (PARTITION BY exercise) AS athlete_count,
    (rank() OVER (PARTITION BY exercise ORDER BY thirtieths) - 1) / athlete_count AS share_below
FROM (
    SELECT exercise, athlete_id, max(weight_lbs * (30 + reps)) AS thirtieths
    FROM stage_sets
    WHERE weight_lbs > 0 AND reps BETWEEN 1 AND 12
    GROUP BY ALL
)
