SELECT
    acquisition_channel_id,
    count(DISTINCT customer_id) AS customers,
    count(*) AS orders,
    customers / (SELECT count(*) FROM assign_cohorts) AS customer_share,
    avg(gross_order_value)::double AS mean_order_value,
    stddev_samp(gross_order_value) AS stddev_order_value,
    count(*) FILTER (discount_amount > 0) / orders AS discount_frequency,
    count(*) FILTER (refund_amount > 0) / orders AS refund_frequency,
    sum(cogs_amount)::double / nullif(sum(gross_order_value) FILTER (cogs_amount IS NOT NULL), 0)
        AS cogs_ratio
FROM fact_order_transactions
GROUP BY acquisition_channel_id
