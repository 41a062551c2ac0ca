WITH frame AS (
    SELECT
        cohort_month AS cohort, acquisition_channel_id AS channel,
        unnest(range(least(24, date_diff('month', cohort_month, DATE '2025-12-01')) + 1))::int
            AS age
    FROM cohort_retention_payback
    WHERE cohort_month_index = 0
)
SELECT mart.* REPLACE (
    age AS cohort_month_index,
    if(age = mart.cohort_month_index, active_retained_customers, 0) AS active_retained_customers,
    if(age = mart.cohort_month_index, retention_rate, 0) AS retention_rate,
    if(age = mart.cohort_month_index, period_net_margin, 0) AS period_net_margin
)
FROM frame
ASOF JOIN cohort_retention_payback AS mart
    ON cohort = cohort_month AND channel = acquisition_channel_id AND age >= mart.cohort_month_index
