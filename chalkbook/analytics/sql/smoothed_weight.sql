-- uses: stage_weights
WITH RECURSIVE points AS (
    SELECT
        athlete_id, logged_date,
        median(weight_lbs::DECIMAL(6, 3))::DOUBLE AS day_weight_lbs,
        row_number() OVER (PARTITION BY athlete_id ORDER BY logged_date) AS point_no
    FROM stage_weights
    GROUP BY athlete_id, logged_date
),
trend AS (
    SELECT *, day_weight_lbs AS trend_lbs FROM points WHERE point_no = 1
    UNION ALL
    SELECT
        points.*,
        points.day_weight_lbs
            + pow(0.9::DOUBLE, points.logged_date - trend.logged_date) * (trend_lbs - points.day_weight_lbs)
    FROM trend
    JOIN points ON points.athlete_id = trend.athlete_id AND points.point_no = trend.point_no + 1
)
SELECT * EXCLUDE (point_no) FROM trend
