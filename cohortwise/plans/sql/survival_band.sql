SELECT
    *,
    greatest(weibull_survival_s_t - ci_width * (1 - weibull_survival_s_t), 0) AS ci_lower_bound,
    least(weibull_survival_s_t + ci_width * (1 - weibull_survival_s_t), 1) AS ci_upper_bound
FROM weibull_survival
