-- uses: stage_sets
SELECT
    request_no, athlete_id, logged_date::VARCHAR AS date, day_type, exercise, side, set_number,
    weight_lbs, reps, set_volume_lbs AS volume
FROM stage_sets
JOIN (
    VALUES (1, 'all', 'LEF'), (2, 'pull', 'Row'), (3, 'push', '_'), (4, 'all', '%'), (5, 'abs', ''),
        (6, 'legs', ' calf')
) requests (request_no, wanted, sought)
    ON (wanted = 'all' OR wanted = day_type)
    AND (contains(exercise, lower(sought)) OR contains(coalesce(side, ''), lower(sought)))
