SELECT DISTINCT ON (customer_id)
    customer_id,
    gross_order_value AS m0_gross_order_value,
    (2000000 * discount_amount::decimal(30, 2) + 100 * gross_order_value * sign(discount_amount))
        ::hugeint // nullif((200 * gross_order_value)::hugeint, 0) / 10000 AS m0_discount_share
FROM order_economics
WHERE customer_id IS NOT NULL
ORDER BY customer_id, order_timestamp, order_id
