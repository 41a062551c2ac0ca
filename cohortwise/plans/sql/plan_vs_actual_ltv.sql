SELECT
    cohort_month, acquisition_channel_id, cohort_month_index,
    cumulative_net_margin::double / cohort_starting_customers AS actual_ltv,
    nominal AS planned_ltv,
    nominal - actual_ltv AS ltv_shortfall,
    actual_ltv / nominal AS plan_attainment
FROM framed_cohort_matrix
JOIN standard_projections USING (acquisition_channel_id)
WHERE t = cohort_month_index
