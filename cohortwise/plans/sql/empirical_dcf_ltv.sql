WITH periods AS (
    SELECT
        curve.acquisition_channel_id,
        tenure_month_t AS forecast_month_t,
        survival_probability_s_t,
        ifnull(sum(gross_contribution_margin)::double / count(DISTINCT customer_id), 0)
            AS mean_margin,
        mean_margin * survival_probability_s_t AS expected_period_margin,
        expected_period_margin * pow(1.12, -tenure_month_t / 12) AS discounted_period_margin
    FROM kaplan_meier_curves AS curve
    LEFT JOIN fact_order_transactions AS fact
        ON fact.acquisition_channel_id = curve.acquisition_channel_id
        AND cohort_month_index = tenure_month_t
    GROUP BY 1, 2, 3
)
SELECT
    *,
    sum(expected_period_margin) OVER so_far AS cumulative_undiscounted_ltv,
    sum(discounted_period_margin) OVER so_far AS cumulative_dcf_ltv
FROM periods
WINDOW so_far AS (PARTITION BY acquisition_channel_id ORDER BY forecast_month_t)
