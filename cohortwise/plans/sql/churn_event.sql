SELECT
    *,
    (last_order_timestamp + to_days(90) < '2025-12-31 23:59:59')::int AS event_churned_e
FROM observed_duration
