-- uses: session_progress
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY athlete_id, exercise, side ORDER BY logged_date, day_type NULLS LAST) AS place,
        place - row_number() OVER (
            PARTITION BY athlete_id, exercise, side, made_progress ORDER BY logged_date, day_type NULLS LAST
        ) AS island,
        count(*) OVER (PARTITION BY athlete_id, exercise, side) AS last_place
    FROM session_progress
)
SELECT
    athlete_id, exercise, side,
    row_number() OVER (PARTITION BY athlete_id, exercise, side ORDER BY island) AS run_no,
    min(logged_date) AS first_date,
    max(logged_date) AS last_date,
    count(*) AS session_count,
    bool_or(place = last_place) AS ongoing
FROM numbered
WHERE NOT made_progress
GROUP BY athlete_id, exercise, side, island
HAVING count(*) >= 3
