SELECT
    acquisition_channel_id, forecast_month_t,
    sum(plan.planned_customers)::bigint AS planned_customers,
    sum(plan.planned_customers * cumulative_undiscounted_ltv) AS nominal_value,
    sum(plan.planned_customers * cumulative_dcf_ltv) AS discounted_value,
    sum(sum(plan.planned_customers * (expected_period_margin - discounted_period_margin)))
        OVER (PARTITION BY acquisition_channel_id ORDER BY forecast_month_t) AS discounting_gap,
    discounting_gap / nullif(sum(plan.planned_customers), 0) AS gap_per_customer
FROM cumulative_projection AS plan
GROUP BY 1, 2
