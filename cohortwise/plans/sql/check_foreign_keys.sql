SELECT
    'customer_exists' AS check_name,
    count(*) AS rows_checked,
    count(*) FILTER (NOT customer_exists) AS violations,
    count(DISTINCT customer_id) FILTER (NOT customer_exists) AS missing_customers
FROM judged_orders
