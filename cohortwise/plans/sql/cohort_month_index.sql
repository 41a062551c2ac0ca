SELECT order_id, customer_id, cohort_month, order_month, cohort_month_index
FROM fact_order_transactions
