SELECT *, exp(-pow(0.38 * hazard_mult * forecast_month_t, 0.82)) AS weibull_survival_s_t
FROM (
    SELECT *, unnest(range(25))::int AS forecast_month_t
    FROM valuation_segments
    WHERE hazard_mult >= 0
        AND isfinite(columns(['hazard_mult', 'ci_width', 'm0', 'aov_margin', 'cac']))
)
