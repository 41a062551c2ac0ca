SELECT cohort_month, acquisition_channel_id, count(*) AS acquired_customers_count
FROM assign_cohorts
GROUP BY ALL
