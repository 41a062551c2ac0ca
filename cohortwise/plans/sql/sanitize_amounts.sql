WITH cleaned AS (
    SELECT
        line_id, order_id,
        [gross_text, discount_text, cogs_text, refund_text] AS texts,
        [regexp_replace(text, '[$€£ \x{A0}]|USD', '', 'g') FOR text IN texts] AS bare_texts,
        [
            if(
                regexp_full_match(bare, '-?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?'),
                try_cast(replace(bare, ',', '') AS decimal(12, 2)),
                NULL
            )
            FOR bare IN bare_texts
        ] AS amounts
    FROM split_order_csv
    WHERE line_kind = 'record'
)
SELECT
    line_id, order_id,
    amounts[1] AS gross_order_value, amounts[2] AS discount_amount,
    amounts[3] AS cogs_amount, amounts[4] AS refund_amount,
    (list_count(texts) - list_count(amounts))::int AS unparseable_count
FROM cleaned
