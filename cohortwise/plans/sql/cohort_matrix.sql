SELECT
    cohort_month, acquisition_channel_id, cohort_month_index, cohort_starting_customers,
    active_retained_customers, period_net_margin, channel_cac::decimal(18, 2) AS channel_cac
FROM cohort_retention_payback
