SELECT (DATE '2024-01-01' + to_months(range))::date AS month FROM range(24)
