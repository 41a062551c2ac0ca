SELECT
    *,
    sum(expected_period_margin) OVER so_far AS cumulative_undiscounted_ltv,
    sum(discounted_period_margin) OVER so_far AS cumulative_dcf_ltv
FROM discount_cash_flows
WINDOW so_far AS (PARTITION BY segment_id ORDER BY forecast_month_t)
