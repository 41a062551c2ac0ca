WITH entries AS (
    SELECT *, (gross_contribution_margin IS NOT NULL)::int AS priced FROM fact_order_transactions
    UNION ALL BY NAME
    SELECT * FROM stage_channel_spend
)
SELECT
    acquisition_channel_id,
    ifnull(sum(gross_order_value), 0)::decimal(18, 2) AS gross_sales,
    ifnull(sum(gross_order_value * (1 - priced)), 0)::decimal(18, 2) AS unpriced_sales,
    ifnull(sum(discount_amount * priced), 0)::decimal(18, 2) AS discounts,
    ifnull(sum(refund_amount * priced), 0)::decimal(18, 2) AS refunds,
    ifnull(sum(cogs_amount * priced), 0)::decimal(18, 2) AS cost_of_goods,
    (gross_sales - unpriced_sales - discounts - refunds - cost_of_goods)::decimal(18, 2)
        AS contribution_margin,
    ifnull(sum(entries.marketing_spend), 0)::decimal(18, 2) AS marketing_spend,
    (contribution_margin - ifnull(sum(entries.marketing_spend), 0))::decimal(18, 2)
        AS margin_after_marketing
FROM entries
GROUP BY acquisition_channel_id
