WITH counted AS (
    SELECT
        cohort_month, acquisition_channel_id, observed_duration_t AS t,
        count(*) AS leaving,
        sum(event_churned_e) AS churned,
        sum(leaving) OVER (PARTITION BY cohort_month, acquisition_channel_id ORDER BY t DESC) AS n
    FROM customer_survival_input
    WHERE acquisition_channel_id IS NOT NULL
    GROUP BY 1, 2, 3
), steps AS (
    SELECT
        *,
        product(1 - churned / n) OVER so_far AS s,
        ifnull(product(1 - churned / n) OVER earlier, 1) - s AS fall
    FROM counted
    WINDOW
        so_far AS (PARTITION BY cohort_month, acquisition_channel_id ORDER BY t),
        earlier AS (
            PARTITION BY cohort_month, acquisition_channel_id ORDER BY t
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
)
SELECT
    cohort_month, acquisition_channel_id,
    sum(leaving)::bigint AS customers,
    sum(churned)::bigint AS churned_customers,
    min(if(t <= 3, s, 1)) AS survival_month_3,
    min(if(t <= 6, s, 1)) AS survival_month_6,
    min(if(t <= 12, s, 1)) AS survival_month_12,
    min(t) FILTER (s <= 0.5 + 1e-9) AS median_lifetime,
    24 - sum(fall * greatest(24 - t, 0)) AS restricted_mean_lifetime
FROM steps
GROUP BY ALL
