-- A thousandth of a month is 2,629,800,000 microseconds.
SELECT
    *,
    if(
        lifetime_orders_count = 1,
        0.99,
        round(
            (epoch_us(last_order_timestamp) - epoch_us(first_order_timestamp) + 1314900000)
                // 2629800000 * 0.001,
            2
        )
    )::decimal(18, 2) AS observed_duration_t
FROM customer_lifetimes
