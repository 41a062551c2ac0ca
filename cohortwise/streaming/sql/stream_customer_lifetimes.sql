-- Reads streamed_orders in place of order_economics.
SELECT * FROM churn_event
