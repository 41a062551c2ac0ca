SELECT
    acquisition_channel_id,
    CASE 5 * discount_amount >= nullif(gross_order_value, 0)
        WHEN true THEN 'deep' WHEN false THEN 'shallow' ELSE 'unknown'
    END AS discount_depth,
    count(*) AS orders,
    count(*) FILTER (refund_amount > 0 AND refund_amount >= gross_order_value) AS full_refunds,
    count(*) FILTER (refund_amount > 0) - full_refunds AS partial_refunds,
    full_refunds / orders AS full_refund_rate,
    partial_refunds / orders AS partial_refund_rate
FROM fact_order_transactions
GROUP BY 1, 2
