WITH pooled AS (
    SELECT
        observed_duration_t AS t,
        sum(churn_events) AS d,
        sum(sum(churn_events + censored)) OVER (ORDER BY t DESC) AS n
    FROM kaplan_meier
    GROUP BY t
), shares AS (
    SELECT
        acquisition_channel_id, d, n,
        max(at_risk) AS present,
        sum(churn_events) AS churning_later,
        present / n AS f
    FROM pooled
    JOIN kaplan_meier ON observed_duration_t >= t
    GROUP BY acquisition_channel_id, t, d, n
)
SELECT
    acquisition_channel_id,
    max(present) AS customers,
    max(churning_later)::bigint AS observed_events,
    sum(d * f) AS expected_events,
    sum(if(n = 1, 0, d * f * (1 - f) * (n - d) / (n - 1))) AS event_variance,
    (observed_events - expected_events) ** 2 / nullif(event_variance, 0) AS chi_square
FROM shares
GROUP BY acquisition_channel_id
