SELECT
    activity_date, acquisition_channel_id,
    count(*) AS orders_90d,
    count(DISTINCT customer_id) AS active_customers
FROM (
    SELECT
        order_timestamp::date + unnest(range(90))::int AS activity_date,
        acquisition_channel_id, customer_id
    FROM fact_order_transactions
)
WHERE year(activity_date) IN (2024, 2025)
GROUP BY ALL
