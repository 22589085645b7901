-- uses: stage_sets
SELECT DISTINCT athlete_id, logged_date, day_type, exercise, side
FROM stage_sets
WHERE (day_type IN ('pull', 'push', 'legs', 'abs')) IS NOT TRUE OR logged_date > DATE '2025-09-30'
