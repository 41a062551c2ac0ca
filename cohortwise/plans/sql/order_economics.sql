SELECT DISTINCT ON (order_id)
    *,
    (gross_order_value - discount_amount - refund_amount)::decimal(18, 2) AS net_order_revenue,
    (net_order_revenue - cogs_amount)::decimal(18, 2) AS gross_contribution_margin
FROM stage_orders
WHERE order_timestamp IS NOT NULL
ORDER BY
    order_id, order_timestamp, customer_id, gross_order_value, discount_amount, cogs_amount,
    refund_amount, order_status
