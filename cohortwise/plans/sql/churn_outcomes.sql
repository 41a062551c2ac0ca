SELECT
    customer_id, acquisition_channel_id,
    (count(*) FILTER (order_timestamp > snapshot) = 0)::int AS churned,
    epoch(snapshot - max(order_timestamp) FILTER (order_timestamp <= snapshot)) AS idle
FROM (SELECT *, TIMESTAMP '2025-10-02 23:59:59' AS snapshot FROM fact_order_transactions)
WHERE order_timestamp <= '2025-12-31 23:59:59'
GROUP BY customer_id, acquisition_channel_id, snapshot
HAVING idle <= 90 * 86400
