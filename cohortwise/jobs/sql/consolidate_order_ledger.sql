WITH sourced AS (
    SELECT *, if(revision_id IS NULL, 'export', 'revision') AS order_source
    FROM merge_order_revisions
    UNION ALL BY NAME
    (
        SELECT DISTINCT ON (order_id) *, 'file' AS order_source
        FROM ingest_order_files
        WHERE outcome = 'loaded'
            AND order_timestamp IS NOT NULL
            AND order_id NOT IN (SELECT order_id FROM order_revisions)
            AND order_id NOT IN (SELECT order_id FROM order_economics)
        ORDER BY order_id, line_id
    )
)
SELECT
    order_id, order_source, customer_id, order_timestamp, gross_order_value, discount_amount,
    cogs_amount, refund_amount, order_status,
    (gross_order_value - discount_amount - refund_amount - cogs_amount)::decimal(18, 2)
        AS gross_contribution_margin,
    date_trunc('month', min(order_timestamp) OVER (PARTITION BY customer_id))::date AS cohort_month,
    acquisition_channel_id, is_paid_acquisition
FROM sourced
JOIN flag_paid_acquisition USING (customer_id)
