SELECT
    *,
    ifnull(date_sub('day', prior_order_timestamp, order_timestamp), 0) AS days_since_prior_order
FROM order_sequence
