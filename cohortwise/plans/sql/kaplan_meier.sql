WITH counted AS (
    SELECT
        acquisition_channel_id, observed_duration_t,
        (sum(count(*)) OVER outliving)::bigint AS at_risk,
        sum(event_churned_e)::bigint AS churn_events,
        count(*) - churn_events AS censored
    FROM customer_survival_input
    WHERE acquisition_channel_id IS NOT NULL
    GROUP BY 1, 2
    WINDOW outliving AS (PARTITION BY acquisition_channel_id ORDER BY observed_duration_t DESC)
)
SELECT *, product(1 - churn_events / at_risk) OVER so_far AS survival_probability
FROM counted
WINDOW so_far AS (PARTITION BY acquisition_channel_id ORDER BY observed_duration_t)
