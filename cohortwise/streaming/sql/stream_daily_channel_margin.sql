SELECT
    order_timestamp::date AS order_date, acquisition_channel_id,
    count(*) AS orders,
    ifnull(sum(columns('^gross_|^net_')), 0)::decimal(18, 2)
FROM streamed_orders
JOIN resolved_customers USING (customer_id)
GROUP BY 1, 2
