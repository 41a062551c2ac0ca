SELECT step.*, cumulative_ltv_to_cac_ratio
FROM cumulative_margin_ltv AS step
JOIN cohort_retention_payback USING (cohort_month, acquisition_channel_id, cohort_month_index)
