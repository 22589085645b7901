-- uses: numbered_readings
SELECT * EXCLUDE (row_no) FROM numbered_readings
