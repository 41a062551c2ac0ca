WITH judged AS (
    SELECT
        line_id, file_name, lines.order_id, customer_id,
        try_strptime(replace(timestamp_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS order_timestamp,
        gross_order_value, discount_amount, cogs_amount, refund_amount,
        lower(regexp_replace(status_text, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS order_status,
        CASE
            WHEN line_kind = 'malformed' THEN 'malformed'
            WHEN lines.order_id IS NULL THEN 'null_order_id'
            WHEN order_timestamp::varchar IS DISTINCT FROM replace(timestamp_text, 'T', ' ')
                THEN 'bad_timestamp'
            WHEN unparseable_count > 0 THEN 'bad_amount'
            WHEN ifnull(gross_order_value, 0) <= 0 THEN 'gross_not_positive'
            ELSE 'loaded'
        END AS outcome
    FROM split_order_csv AS lines
    LEFT JOIN sanitize_amounts USING (line_id)
    WHERE line_kind IN ('record', 'malformed')
)
SELECT line_id, file_name, outcome FROM judged WHERE outcome <> 'loaded'
UNION ALL BY NAME
SELECT * FROM judged WHERE outcome = 'loaded'
