SELECT
    order_timestamp::date AS order_date,
    count(*) AS order_rows,
    count(*) - count(order_id) AS null_order_ids,
    count(*) FILTER (NOT customer_exists) AS unknown_customers,
    count(*) FILTER (NOT amounts_sound) AS bad_amounts,
    count(*) FILTER (customer_exists AND NOT order_after_signup) AS bad_times,
    count(order_id) FILTER (amounts_sound AND order_after_signup) AS clean_rows
FROM judged_orders
GROUP BY ALL
