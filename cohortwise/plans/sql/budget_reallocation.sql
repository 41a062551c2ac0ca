WITH funded AS (
    SELECT
        cohort_month, acquisition_channel_id,
        total_marketing_spend AS base_spend,
        sum(gross_contribution_margin)::decimal(18, 2) AS base_margin,
        base_spend * (base_margin::double / base_spend) ** (1 / 0.15) AS pull
    FROM monthly_channel_cac
    JOIN fact_order_transactions USING (cohort_month, acquisition_channel_id)
    GROUP BY 1, 2, 3
    HAVING base_spend > 0 AND base_margin > 0
)
SELECT
    * EXCLUDE (pull),
    sum(base_spend) OVER together * pull / sum(pull) OVER together AS optimal_spend,
    base_margin * (optimal_spend / base_spend) ** 0.85 AS optimal_margin,
    0.85 * optimal_margin / optimal_spend AS marginal_roas
FROM funded
WINDOW together AS (PARTITION BY cohort_month)
