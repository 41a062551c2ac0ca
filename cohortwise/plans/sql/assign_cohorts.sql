SELECT
    customer_id, acquisition_channel_id, is_paid_acquisition, country_code, signup_timestamp,
    first_order_timestamp, cohort_month
FROM flag_paid_acquisition
JOIN first_orders USING (customer_id)
