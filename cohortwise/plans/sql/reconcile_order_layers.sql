WITH sightings (layer, order_month, gross) AS (
    SELECT 'raw', date_trunc('month', order_timestamp)::date, NULL FROM raw_orders
    UNION ALL SELECT 'staged', order_month, gross_order_value FROM stage_orders
    UNION ALL SELECT 'resolved', order_month, NULL FROM order_economics
    UNION ALL SELECT 'fact', order_month, gross_order_value FROM fact_order_transactions
)
SELECT
    order_month,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    raw_rows - count(*) FILTER (layer = 'staged') AS dropped_in_staging,
    count(*) FILTER (layer = 'staged' AND order_month IS NULL) AS undated,
    raw_rows - dropped_in_staging - undated - count(*) FILTER (layer = 'resolved') AS repeated,
    count(*) FILTER (layer = 'resolved') - count(*) FILTER (layer = 'fact') AS without_customer,
    count(*) FILTER (layer = 'fact') AS fact_rows,
    sum(if(layer = 'staged', gross, 0))::decimal(18, 2) AS staged_gross,
    sum(if(layer = 'fact', gross, 0))::decimal(18, 2) AS fact_gross
FROM sightings
GROUP BY order_month
