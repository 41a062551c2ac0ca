WITH dated_rows (view_name, period_month) AS (
    SELECT 'stg_customers', signup_month FROM stage_customers
    UNION ALL SELECT 'stg_orders', order_month FROM stage_orders
    UNION ALL SELECT 'stg_channel_spend', spend_month FROM stage_channel_spend
    UNION ALL SELECT 'int_customer_cohort_assignments', cohort_month FROM assign_cohorts
    UNION ALL SELECT 'int_order_transactions_sequenced', cohort_month FROM fact_order_transactions
    UNION ALL SELECT 'int_monthly_channel_cac', cohort_month FROM monthly_channel_cac
    UNION ALL SELECT 'mart_cohort_retention_payback', cohort_month FROM cohort_retention_payback
    UNION ALL SELECT 'mart_customer_survival_input', cohort_month FROM customer_survival_input
)
SELECT *, count(*) AS row_count FROM dated_rows GROUP BY ALL
