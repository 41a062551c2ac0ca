WITH matched AS (
    SELECT
        line_id, file_name,
        regexp_replace(line_text, '^\x{FEFF}', '') AS line,
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] AS fields,
        CASE
            WHEN line = '' THEN 'blank'
            WHEN NOT regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*)){8}') THEN 'malformed'
            WHEN fields[1] = 'order_id' THEN 'header'
            ELSE 'record'
        END AS line_kind,
        if(line_kind = 'record', fields, NULL) AS texts
    FROM order_csv_lines
)
SELECT
    line_id, file_name, line_kind,
    texts[1] AS order_id, texts[2] AS customer_id, texts[3] AS timestamp_text,
    texts[4] AS gross_text, texts[5] AS discount_text, texts[6] AS cogs_text,
    texts[7] AS refund_text, texts[8] AS status_text
FROM matched
