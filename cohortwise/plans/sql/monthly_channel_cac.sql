-- (2a + sign(a) * b) // 2b is a / b rounded half away from zero, in integers.
SELECT
    sizes.*,
    booked::decimal(18, 2) AS total_marketing_spend,
    ((200 * booked)::hugeint + sign(booked) * acquired_customers_count)
        // (2 * acquired_customers_count) / 100 AS channel_cac
FROM cohort_sizes AS sizes, LATERAL (
    SELECT ifnull(sum(marketing_spend), 0) AS booked
    FROM stage_channel_spend AS spend
    WHERE spend.spend_month = sizes.cohort_month
        AND spend.acquisition_channel_id = sizes.acquisition_channel_id
)
