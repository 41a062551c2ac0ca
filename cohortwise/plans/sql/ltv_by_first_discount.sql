SELECT
    acquisition_channel_id,
    CASE
        WHEN m0_discount_share > 0.15 THEN 'over_15'
        WHEN m0_discount_share > 0 THEN 'up_to_15'
        WHEN m0_discount_share <= 0 THEN 'none'
        ELSE 'unknown'
    END AS discount_band,
    count(*) AS customers,
    avg((lifetime_orders_count > 1)::int) AS repeat_rate,
    avg(event_churned_e) AS churn_rate,
    avg(lifetime_margin_total::double) AS mean_lifetime_margin,
    median(lifetime_margin_total::double) AS median_lifetime_margin
FROM customer_survival_input
GROUP BY ALL
