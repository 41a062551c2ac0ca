SELECT step.*, net_capital_recovery_dollars
FROM cumulative_margin AS step
JOIN cohort_retention_payback USING (cohort_month, acquisition_channel_id, cohort_month_index)
