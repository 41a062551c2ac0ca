SELECT
    customer_id,
    min(order_timestamp) AS first_order_timestamp,
    min(order_month) AS cohort_month
FROM order_economics
WHERE customer_id IS NOT NULL
GROUP BY ALL
