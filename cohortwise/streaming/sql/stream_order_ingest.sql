SELECT DISTINCT * FROM stage_orders
