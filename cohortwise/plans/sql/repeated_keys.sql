SELECT
    'raw_customers' AS source_table, customer_id AS key_value,
    count(*) AS copies, count(DISTINCT raw_customers) AS versions
FROM raw_customers
GROUP BY customer_id
HAVING count(*) > 1
UNION ALL
SELECT 'raw_orders', order_id, count(*), count(DISTINCT raw_orders)
FROM raw_orders
GROUP BY order_id
HAVING count(*) > 1
