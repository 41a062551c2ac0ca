SELECT *, if(forecast_month_t = 0, m0, weibull_survival_s_t * aov_margin) AS expected_period_margin
FROM weibull_survival
