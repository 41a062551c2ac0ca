WITH winners AS (
    SELECT DISTINCT ON (order_id) *
    FROM order_revisions
    ORDER BY order_id, revised_at DESC, revision_id DESC
), cleaned AS (
    SELECT
        order_id, customer_id, order_timestamp,
        date_trunc('month', order_timestamp)::date AS order_month,
        try_cast(columns('_value$|_amount$')::varchar AS decimal(12, 2)),
        lower(regexp_replace(order_status, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS order_status,
        revision_id
    FROM winners
    WHERE NOT is_deleted AND order_timestamp IS NOT NULL AND winners.gross_order_value > 0
)
SELECT *, NULL AS revision_id FROM order_economics ANTI JOIN winners USING (order_id)
UNION ALL BY NAME
SELECT
    *,
    gross_order_value - discount_amount - refund_amount AS net_order_revenue,
    net_order_revenue - cogs_amount AS gross_contribution_margin
FROM cleaned
WHERE gross_order_value IS NOT NULL
