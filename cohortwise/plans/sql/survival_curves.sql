SELECT
    segment_id, acquisition_channel_id,
    forecast_month_t AS tenure_month_t,
    round_even(1e4 * weibull_survival_s_t, 0) / 1e4 AS survival_probability_s_t,
    round_even(1e4 * columns('^ci_.*_bound$'), 0) / 1e4 AS '\0'
FROM survival_band
