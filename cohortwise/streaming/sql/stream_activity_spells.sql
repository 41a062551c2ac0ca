WITH marked AS (
    SELECT
        customer_id, order_timestamp,
        order_timestamp > lag(order_timestamp) OVER history + to_days(90) AS comeback
    FROM streamed_orders
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (comeback) OVER history AS spell
    FROM marked
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_timestamp)
)
SELECT
    customer_id,
    min(order_timestamp) AS spell_start,
    max(order_timestamp) AS spell_end,
    count(*) AS orders,
    spell_end + to_days(90) < '2025-12-31 23:59:59' AS ended_in_churn
FROM numbered
GROUP BY customer_id, spell
