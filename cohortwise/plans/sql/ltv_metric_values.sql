WITH measured (channel, metric, value) AS (
    SELECT acquisition_channel_id, 'lifetime_margin', lifetime_margin_total
    FROM customer_survival_input
    UNION ALL
    SELECT acquisition_channel_id, 'first_order_value', m0_gross_order_value
    FROM customer_survival_input
    UNION ALL
    SELECT acquisition_channel_id, 'repurchase_days', days_since_prior_order
    FROM fact_order_transactions
    WHERE customer_order_sequence > 1
)
SELECT channel, metric, list(value::double) AS sample
FROM measured
WHERE value IS NOT NULL
GROUP BY ALL
