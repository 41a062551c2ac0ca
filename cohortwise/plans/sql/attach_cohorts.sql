SELECT orders.* EXCLUDE (order_status), cohort_month, acquisition_channel_id, is_paid_acquisition
FROM order_economics AS orders
JOIN assign_cohorts USING (customer_id)
