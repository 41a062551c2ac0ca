SELECT
    order_id,
    customer_id,
    order_timestamp,
    date_trunc('month', order_timestamp)::date AS order_month,
    try_cast(columns('_value$|_amount$')::varchar AS decimal(12, 2)),
    lower(regexp_replace(order_status, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS order_status
FROM raw_orders AS raw
WHERE order_id IS NOT NULL
    AND raw.gross_order_value > 0
    AND try_cast(raw.gross_order_value::varchar AS decimal(12, 2)) IS NOT NULL
