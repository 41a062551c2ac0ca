WITH sampled AS (
    SELECT
        acquisition_channel_id, t,
        min(if(observed_duration_t <= t, survival_probability, 1)) AS s,
        sum(if(observed_duration_t <= t, churn_events / at_risk / (at_risk - churn_events), 0))
            AS g,
        if(s IN (0, 1), 0, 1.959964 * sqrt(g) / -ln(s)) AS w
    FROM (SELECT *, unnest(range(25))::int AS t FROM kaplan_meier)
    GROUP BY 1, 2
)
SELECT
    acquisition_channel_id,
    t AS tenure_month_t,
    s AS survival_probability_s_t,
    s ** exp(w) AS ci_lower_bound,
    s ** exp(-w) AS ci_upper_bound
FROM sampled
