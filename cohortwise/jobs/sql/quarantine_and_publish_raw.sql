SELECT order_id, customer_id, order_timestamp, outcome FROM triaged_orders
