SELECT
    customer_id, acquisition_channel_id, began,
    max((customer_order_sequence = 2 AND age <= 90)::int) AS reordered,
    ifnull(sum(gross_contribution_margin) FILTER (age < 30), 0)::double AS early,
    ifnull(sum(gross_contribution_margin) FILTER (age < 365), 0)::double AS year
FROM (
    SELECT
        *,
        min(order_timestamp) OVER (PARTITION BY customer_id) AS began,
        epoch(order_timestamp - began) / 86400 AS age
    FROM fact_order_transactions
)
GROUP BY ALL
