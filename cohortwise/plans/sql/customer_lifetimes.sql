SELECT
    customer_id,
    min(order_timestamp) AS first_order_timestamp,
    max(order_timestamp) AS last_order_timestamp,
    count(*) AS lifetime_orders_count,
    sum(gross_contribution_margin)::decimal(18, 2) AS lifetime_margin_total
FROM order_economics
WHERE customer_id IS NOT NULL
GROUP BY ALL
