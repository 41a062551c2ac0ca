SELECT
    'customer_id_unique' AS check_name,
    count(*) AS rows_checked,
    count(*) - count(DISTINCT [customer_id]) AS violations
FROM raw_customers
UNION ALL
SELECT 'order_id_unique', count(*), count(*) - count(DISTINCT [order_id]) FROM raw_orders
