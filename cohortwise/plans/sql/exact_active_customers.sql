SELECT
    grain,
    date_trunc(nullif(grain, 'all'), order_timestamp)::date AS period_start,
    acquisition_channel_id,
    count(*) AS orders,
    count(DISTINCT customer_id) AS active_customers
FROM fact_order_transactions, unnest(['month', 'quarter', 'year', 'all']) AS grains (grain)
GROUP BY ALL
