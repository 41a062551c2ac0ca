SELECT step.*, cumulative_net_margin
FROM cohort_matrix AS step
JOIN cohort_retention_payback USING (cohort_month, acquisition_channel_id, cohort_month_index)
