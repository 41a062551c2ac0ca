WITH budgets AS (
    SELECT
        acquisition_channel_id,
        unnest([50, 75, 100, 125, 150, 200]) AS budget_percent,
        total_spend AS base_spend,
        ifnull(sum(gross_contribution_margin), 0)::decimal(18, 2) AS base_margin
    FROM blended_cac
    LEFT JOIN fact_order_transactions USING (acquisition_channel_id)
    GROUP BY acquisition_channel_id, total_spend
)
SELECT
    *,
    base_spend * (budget_percent / 100) AS simulated_spend,
    if(base_spend > 0, base_margin * (budget_percent / 100) ** 0.85, NULL) AS simulated_margin,
    (simulated_margin - base_margin) / nullif(simulated_spend - base_spend, 0) AS marginal_roas
FROM budgets
