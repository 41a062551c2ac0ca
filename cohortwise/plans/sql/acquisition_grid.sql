SELECT signup_month, acquisition_channel_id, ifnull(acquired_count, 0) AS acquired_count
FROM (
    SELECT unnest((SELECT list(month) FROM study_months)) AS signup_month, acquisition_channel_id
    FROM dim_acquisition_channel
)
LEFT JOIN signup_counts USING (signup_month, acquisition_channel_id)
