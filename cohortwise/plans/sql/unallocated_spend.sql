SELECT
    spend_month, booked.acquisition_channel_id,
    CASE
        WHEN spend_month IS NULL THEN 'no_month'
        WHEN booked.acquisition_channel_id IS NULL THEN 'no_channel'
        WHEN day(spend_month) > 1 THEN 'mid_month'
        ELSE 'no_acquisitions'
    END AS reason,
    count(*) AS bookings,
    ifnull(sum(marketing_spend), 0)::decimal(18, 2) AS lost_spend
FROM clean_bookings AS booked
ANTI JOIN assign_cohorts AS buyers
    ON cohort_month = spend_month AND buyers.acquisition_channel_id = booked.acquisition_channel_id
GROUP BY ALL
