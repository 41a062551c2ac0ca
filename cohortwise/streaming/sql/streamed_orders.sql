SELECT
    *,
    gross_order_value - discount_amount - refund_amount AS net_order_revenue,
    net_order_revenue - cogs_amount AS gross_contribution_margin
FROM stream_order_ingest
WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
