-- Reads all_plans in place of valuation_segments.
SELECT
    try_cast(curve.segment_id AS bigint) AS segment_id,
    curve.acquisition_channel_id,
    tenure_month_t AS month_t,
    survival_probability_s_t, ci_lower_bound, ci_upper_bound, cumulative_undiscounted_ltv,
    cumulative_dcf_ltv, dcf_ltv_to_cac_ratio, dcf_payback_flag
FROM survival_curves AS curve
JOIN dcf_ltv_projections AS projection
    ON projection.segment_id = curve.segment_id AND forecast_month_t = tenure_month_t
