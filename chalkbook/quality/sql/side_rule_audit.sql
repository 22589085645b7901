-- uses: stage_sets
SELECT
    exercise, is_unilateral,
    count(*) AS set_count,
    count(*) FILTER (WHERE sided) AS sided_sets,
    count(*) FILTER (WHERE sided != is_unilateral) AS disagreeing_sets,
    count(DISTINCT athlete_id) FILTER (WHERE sided != is_unilateral) AS disagreeing_athletes
FROM (SELECT *, (side IN ('left', 'right')) IS TRUE AS sided FROM stage_sets)
GROUP BY ALL
