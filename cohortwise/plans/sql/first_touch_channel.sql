SELECT
    customers.customer_id,
    customers.acquisition_channel_id AS recorded_channel,
    count(visit_id) AS touches,
    first(visit_id ORDER BY visit_timestamp, visit_id) AS first_visit_id,
    first(visits.acquisition_channel_id ORDER BY visit_timestamp, visit_id) AS first_touch_channel,
    recorded_channel = first_touch_channel AS channels_agree
FROM resolved_customers AS customers
LEFT JOIN attribute_utm AS visits
    ON visits.customer_id = customers.customer_id AND visit_timestamp <= signup_timestamp
GROUP BY 1, 2
