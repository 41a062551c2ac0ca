SELECT
    order_id, customer_id, order_timestamp, order_month,
    row_number() OVER history AS customer_order_sequence,
    first(order_timestamp) OVER history AS first_order_timestamp,
    lag(order_timestamp) OVER history AS prior_order_timestamp
FROM order_economics
WHERE customer_id IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_timestamp, order_id)
