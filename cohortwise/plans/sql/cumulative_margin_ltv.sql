SELECT step.*, cumulative_margin_ltv::decimal(18, 2) AS cumulative_margin_ltv
FROM cumulative_margin AS step
JOIN cohort_retention_payback USING (cohort_month, acquisition_channel_id, cohort_month_index)
