SELECT signup_month, acquisition_channel_id, count(*) AS acquired_count
FROM resolved_customers
GROUP BY ALL
