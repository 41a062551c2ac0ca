SELECT
    customer_id, acquisition_channel_id, is_paid_acquisition, cohort_month, m0_gross_order_value,
    m0_discount_share, lifetime_orders_count, lifetime_margin_total, observed_duration_t,
    event_churned_e
FROM assign_cohorts
JOIN first_order_covariates USING (customer_id)
JOIN churn_event USING (customer_id)
