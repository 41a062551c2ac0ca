-- Reads merge_order_revisions in place of order_economics.
SELECT * FROM fact_order_transactions
