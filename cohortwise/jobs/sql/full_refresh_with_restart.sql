-- Reads published_orders in place of raw_orders.
SELECT
    acquisition_channel_id,
    count(*) AS customers,
    sum(event_churned_e)::bigint AS churned_customers,
    sum(lifetime_orders_count)::bigint AS orders,
    ifnull(sum(lifetime_margin_total), 0)::decimal(18, 2) AS total_margin,
    blended_cac, cumulative_undiscounted_ltv, cumulative_dcf_ltv
FROM customer_survival_input
JOIN blended_cac USING (acquisition_channel_id)
JOIN empirical_dcf_ltv USING (acquisition_channel_id)
WHERE forecast_month_t = 24
GROUP BY ALL
