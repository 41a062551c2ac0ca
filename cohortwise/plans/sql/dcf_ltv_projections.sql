SELECT
    segment_id, acquisition_channel_id, forecast_month_t,
    round_even(1e4 * weibull_survival_s_t, 0) / 1e4 AS weibull_survival_s_t,
    round_even(100 * expected_period_margin, 0) / 100 + 0 AS expected_period_margin,
    round_even(1e4 * discount_factor, 0) / 1e4 AS discount_factor,
    round_even(100 * discounted_period_margin, 0) / 100 + 0 AS discounted_period_margin,
    round_even(100 * cumulative_undiscounted_ltv, 0) / 100 + 0 AS cumulative_undiscounted_ltv,
    round_even(100 * cumulative_dcf_ltv, 0) / 100 + 0 AS cumulative_dcf_ltv,
    cac AS allocated_cac,
    round_even(100 * dcf_ltv_to_cac_ratio, 0) / 100 + 0 AS dcf_ltv_to_cac_ratio,
    undiscounted_payback_flag, dcf_payback_flag
FROM projected_payback
