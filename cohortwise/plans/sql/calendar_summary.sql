SELECT
    order_month, acquisition_channel_id,
    monthname(order_month) AS month_name,
    month(order_month)::int AS month_number,
    quarter(order_month)::int AS calendar_quarter,
    year(order_month)::int AS calendar_year,
    count(*) AS orders,
    count(DISTINCT customer_id) AS active_customers,
    count(*) FILTER (customer_order_sequence = 1) AS new_customers,
    ifnull(sum(columns('^gross_|^discount_')), 0)::decimal(18, 2)
FROM fact_order_transactions
GROUP BY order_month, acquisition_channel_id
