SELECT
    'order_after_signup' AS check_name,
    count(*) AS rows_checked,
    count(*) FILTER (NOT order_after_signup) AS violations
FROM judged_orders
WHERE customer_exists
