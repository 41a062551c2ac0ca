SELECT
    signups.customer_id, signup_timestamp,
    count(DISTINCT order_id) AS orders_in_30_days,
    min(order_timestamp) AS first_order_timestamp,
    count(order_id) > 0 AS converted
FROM stage_customers AS signups
LEFT JOIN stage_orders AS bought
    ON bought.customer_id = signups.customer_id
    AND order_timestamp BETWEEN signup_timestamp AND signup_timestamp + to_days(30)
WHERE signup_timestamp IS NOT NULL
GROUP BY ALL
