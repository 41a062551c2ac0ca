WITH faulted AS (
    SELECT
        *,
        CASE
            WHEN order_id IS NULL THEN 'null_order_id'
            WHEN NOT customer_exists THEN 'unknown_customer'
            WHEN NOT amounts_sound THEN 'bad_amount'
            WHEN NOT order_after_signup THEN 'bad_time'
        END AS fault
    FROM judged_orders
)
SELECT *, ifnull(fault, if(row_number() OVER versions = 1, 'published', 'repeated')) AS outcome
FROM faulted
WINDOW versions AS (
    PARTITION BY order_id, fault
    ORDER BY
        order_timestamp, customer_id, gross_order_value, discount_amount, cogs_amount,
        refund_amount, order_status
)
