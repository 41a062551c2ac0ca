SELECT
    acquisition_channel_id, customer_order_sequence,
    count(*) AS customers,
    count(next_gap) AS repeat_customers,
    count(next_gap) / count(*) AS repeat_rate,
    avg(next_gap) AS mean_days_to_next
FROM (
    SELECT *, lead(days_since_prior_order) OVER history AS next_gap
    FROM fact_order_transactions
    WINDOW history AS (PARTITION BY customer_id ORDER BY customer_order_sequence)
)
GROUP BY ALL
