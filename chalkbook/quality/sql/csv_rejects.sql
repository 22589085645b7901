-- uses: csv_values
SELECT upload_id, table_name, record_no, column_name, raw_value, reason
FROM (
    SELECT
        *,
        trim(raw_value, ' ') AS bare,
        CASE
            WHEN column_name = 'date' THEN CASE
                WHEN NOT regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN 'malformed'
                WHEN (try_cast(bare AS DATE) >= DATE '0001-01-01') IS NOT TRUE THEN 'malformed'
            END
            WHEN column_name = 'weight_lbs' THEN CASE
                WHEN NOT regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)') THEN 'malformed'
                WHEN try_cast(bare AS DECIMAL(6, 2)) IS NULL THEN 'out_of_range'
                WHEN table_name = 'weight_log' AND abs(try_cast(bare AS DECIMAL(6, 2))) >= 1000
                    THEN 'out_of_range'
            END
            WHEN table_name = 'weight_log' THEN NULL
            WHEN column_name IN ('set_number', 'reps') THEN CASE
                WHEN NOT regexp_full_match(bare, '[+-]?\d+') THEN 'malformed'
                WHEN try_cast(bare AS INTEGER) IS NULL THEN 'out_of_range'
            END
            WHEN length(rtrim(raw_value, ' '))
                > CASE column_name WHEN 'day_type' THEN 20 WHEN 'exercise' THEN 100 WHEN 'side' THEN 10 END
                THEN 'too_long'
        END AS reason
    FROM csv_values
    WHERE raw_value IS NOT NULL
)
WHERE reason IS NOT NULL
