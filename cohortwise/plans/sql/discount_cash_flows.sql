SELECT
    *,
    pow(1.12, -forecast_month_t / 12) AS discount_factor,
    expected_period_margin * discount_factor AS discounted_period_margin
FROM expected_margin
