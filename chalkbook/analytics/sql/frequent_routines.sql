-- uses: stage_sets
WITH RECURSIVE trained AS (SELECT DISTINCT athlete_id, logged_date, exercise FROM stage_sets),
all_days AS (SELECT count(DISTINCT (athlete_id, logged_date)) FROM trained),
common AS (FROM trained QUALIFY 100 * count(*) OVER (PARTITION BY exercise) >= (FROM all_days)),
combinations AS (
    SELECT athlete_id, logged_date, [exercise] AS chosen FROM common
    UNION ALL
    SELECT athlete_id, logged_date, list_append(chosen, exercise)
    FROM (FROM combinations QUALIFY 100 * count(*) OVER (PARTITION BY chosen) >= (FROM all_days))
    JOIN common USING (athlete_id, logged_date)
    WHERE exercise > chosen[-1] AND len(chosen) < 4
)
SELECT
    chosen[1] AS exercise_1, chosen[2] AS exercise_2, chosen[3] AS exercise_3, chosen[4] AS exercise_4,
    count(*) AS day_count,
    count(*) / (FROM all_days) AS day_share
FROM combinations
WHERE len(chosen) > 1
GROUP BY chosen
HAVING 100 * count(*) >= (FROM all_days)
