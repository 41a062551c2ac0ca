SELECT
    cohort_month, acquisition_channel_id, cohort_month_index,
    count(DISTINCT customer_id) AS active_retained_customers,
    count(*) AS total_orders,
    sum(gross_order_value)::decimal(18, 2) AS period_gross_revenue,
    sum(discount_amount)::decimal(18, 2) AS period_discounts,
    sum(refund_amount)::decimal(18, 2) AS period_refunds,
    sum(cogs_amount)::decimal(18, 2) AS period_cogs,
    sum(net_order_revenue)::decimal(18, 2) AS period_net_revenue,
    sum(gross_contribution_margin)::decimal(18, 2) AS period_net_margin
FROM fact_order_transactions
GROUP BY ALL
