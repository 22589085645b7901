-- uses: csv_records
SELECT
    upload_id, table_name, athlete_id,
    try_cast(trim(date) AS DATE) AS date,
    day_type[:20] AS day_type, exercise[:100] AS exercise, side[:10] AS side,
    try_cast(set_number AS INTEGER) AS set_number,
    try_cast(weight_lbs AS DECIMAL(6, 2)) AS weight_lbs,
    try_cast(reps AS INTEGER) AS reps
FROM csv_records
