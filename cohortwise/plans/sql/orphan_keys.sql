SELECT
    customer_id,
    count(*) AS order_rows,
    count(DISTINCT order_id) AS distinct_orders,
    min(order_timestamp) AS first_order_timestamp,
    max(order_timestamp) AS last_order_timestamp
FROM raw_orders
ANTI JOIN raw_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
