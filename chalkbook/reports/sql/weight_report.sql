-- uses: numbered_readings
SELECT
    athlete_id, row_no, logged_date::VARCHAR AS date, weight_lbs,
    weight_7day_avg_lbs AS rolling_7d_avg, weight_change_lbs AS change
FROM numbered_readings
