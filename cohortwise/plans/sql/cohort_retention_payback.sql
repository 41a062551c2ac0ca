-- Everything is worked out in whole cents, so that halves round exactly.
WITH in_cents AS (
    SELECT
        cohort_month, acquisition_channel_id, cohort_month_index,
        acquired_customers_count AS members,
        active_retained_customers AS active,
        ifnull(period_net_margin, 0) AS margin,
        round(100 * channel_cac)::hugeint AS cost,
        (100 * sum(ifnull(period_net_margin, 0)) OVER ageing)::hugeint AS earned,
        (2 * earned + sign(earned) * members) // (2 * members) AS worth
    FROM cohort_activity
    JOIN monthly_channel_cac USING (cohort_month, acquisition_channel_id)
    WINDOW ageing AS (PARTITION BY cohort_month, acquisition_channel_id ORDER BY cohort_month_index)
)
SELECT
    cohort_month, acquisition_channel_id, cohort_month_index,
    members AS cohort_starting_customers,
    active AS active_retained_customers,
    (20000 * active + members) // (2 * members) / 10000 AS retention_rate,
    margin::decimal(18, 2) AS period_net_margin,
    (earned * 0.01)::decimal(18, 2) AS cumulative_net_margin,
    cost / 100 AS channel_cac,
    worth / 100 AS cumulative_margin_ltv,
    (earned - members * cost) / 100 AS net_capital_recovery_dollars,
    if(cost > 0, (200 * worth + sign(worth) * cost) // (2 * cost) / 100, NULL)
        AS cumulative_ltv_to_cac_ratio,
    CASE
        WHEN cost = 0 THEN 'Organic / Pure Profit'
        WHEN worth < cost THEN 'Unrecovered Capital'
        WHEN worth < 2 * cost THEN 'Breakeven / Recovered'
        ELSE 'Profitable Compounding'
    END AS payback_status
FROM in_cents
