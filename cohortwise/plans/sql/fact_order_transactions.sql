SELECT
    order_id, customer_id, cohort_month, order_month, acquisition_channel_id, is_paid_acquisition,
    order_timestamp,
    date_diff('month', cohort_month, order_month)::int AS cohort_month_index,
    row_number() OVER history AS customer_order_sequence,
    (epoch_us(order_timestamp) - epoch_us(lag(order_timestamp, 1, order_timestamp) OVER history))
        // 86400000000 AS days_since_prior_order,
    gross_order_value, discount_amount, refund_amount, cogs_amount, net_order_revenue,
    gross_contribution_margin
FROM order_economics
JOIN assign_cohorts USING (customer_id)
WINDOW history AS (PARTITION BY customer_id ORDER BY order_timestamp, order_id)
