WITH stressed AS (
    SELECT *, unnest((SELECT list(s) FROM dim_scenario_params AS s), recursive := true)
    FROM expected_margin
), accrued AS (
    SELECT
        *,
        expected_period_margin * margin_multiplier AS margin,
        sum(margin * pow(1 + wacc_hurdle_rate, -forecast_month_t / 12)) OVER so_far AS worth
    FROM stressed
    WHERE wacc_hurdle_rate > -1 AND isfinite(wacc_hurdle_rate) AND isfinite(margin_multiplier)
    WINDOW so_far AS (PARTITION BY segment_id, param_id ORDER BY forecast_month_t)
)
SELECT
    segment_id, param_id, acquisition_channel_id,
    sum(margin) AS nominal_ltv,
    arg_max(worth, forecast_month_t) AS dcf_ltv,
    if(cac > 0, dcf_ltv / cac, NULL) AS dcf_ltv_to_cac_ratio,
    min(forecast_month_t) FILTER (cac <= 0 OR worth >= cac - 1e-9) AS dcf_payback_month
FROM accrued
GROUP BY segment_id, param_id, acquisition_channel_id, cac
