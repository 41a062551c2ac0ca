WITH closes AS (
    SELECT month, month + to_months(1) - to_seconds(1) AS cutoff
    FROM (SELECT month FROM study_months UNION ALL SELECT DATE '2023-12-01')
), states AS (
    SELECT
        month, customer_id, acquisition_channel_id,
        max(order_timestamp) + to_days(90) < cutoff AS gone,
        lag(gone) OVER (PARTITION BY customer_id ORDER BY month) AS was_gone
    FROM fact_order_transactions
    JOIN closes ON order_timestamp <= cutoff
    GROUP BY month, cutoff, customer_id, acquisition_channel_id
)
SELECT
    month AS snapshot_month, acquisition_channel_id,
    count(*) FILTER (NOT gone) AS active_customers,
    count(*) FILTER (gone) AS churned_customers,
    count(*) FILTER (was_gone IS NULL) AS new_customers,
    count(*) FILTER (gone AND NOT was_gone) AS newly_churned,
    count(*) FILTER (was_gone AND NOT gone) AS reactivated
FROM states
WHERE year(month) >= 2024
GROUP BY ALL
