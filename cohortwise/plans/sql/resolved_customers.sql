SELECT DISTINCT ON (customer_id) *
FROM stage_customers
ORDER BY customer_id, signup_timestamp, acquisition_channel_id, country_code
