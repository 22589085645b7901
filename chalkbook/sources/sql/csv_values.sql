-- One row per record and header name of every uploaded file, with the field as text.
WITH files AS (
    SELECT upload_id, 'workout_log' AS table_name, workout_csv AS body FROM log_uploads
    UNION ALL
    SELECT upload_id, 'weight_log', weight_csv FROM log_uploads
),
tokens AS (
    SELECT upload_id, table_name, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (
        SELECT *, regexp_extract_all(body || chr(10), '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS found FROM files
    )
),
on_lines AS (
    SELECT
        *,
        regexp_replace(token, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (WHERE ends_with(token, chr(10))) OVER (
            PARTITION BY upload_id, table_name ORDER BY token_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line_no
    FROM tokens
),
fields AS (
    SELECT
        upload_id, table_name, line_no,
        row_number() OVER (PARTITION BY upload_id, table_name, line_no ORDER BY token_no) AS place,
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '') AS raw_value
    FROM on_lines
    QUALIFY place > 1 OR field != '' OR token = ','
),
headers AS (
    SELECT upload_id, table_name, raw_value AS column_name, max(place) AS place
    FROM fields
    WHERE line_no = 0
    GROUP BY ALL
)
SELECT
    upload_id, table_name,
    dense_rank() OVER (PARTITION BY upload_id, table_name ORDER BY line_no) AS record_no,
    column_name, raw_value
FROM fields
LEFT JOIN headers USING (upload_id, table_name, place)
WHERE line_no > 0
