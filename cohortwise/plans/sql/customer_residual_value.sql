SELECT
    customer_id, acquisition_channel_id,
    ifnull(lifetime_margin_total, 0) AS realized_margin,
    ifnull(channel_cac, 0) AS allocated_cac,
    if(
        event_churned_e = 1,
        0,
        list_sum([
            aov_margin * pow(1.12, -k / 12)
                * exp(-pow(0.38 * hazard_mult * (observed_duration_t + k), 0.82))
                / exp(-pow(0.38 * hazard_mult * observed_duration_t, 0.82))
            FOR k IN range(1, 25)
        ])
    ) AS residual_dcf,
    realized_margin - allocated_cac + residual_dcf AS net_customer_value
FROM customer_survival_input
LEFT JOIN monthly_channel_cac USING (cohort_month, acquisition_channel_id)
LEFT JOIN standard_plans USING (acquisition_channel_id)
