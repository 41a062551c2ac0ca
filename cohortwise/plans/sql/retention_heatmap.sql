SELECT
    cohort_month, acquisition_channel_id, cohort_starting_customers,
    rates[1] AS month_00, rates[2] AS month_01, rates[3] AS month_02,
    rates[4] AS month_03, rates[5] AS month_04, rates[6] AS month_05,
    rates[7] AS month_06, rates[8] AS month_07, rates[9] AS month_08,
    rates[10] AS month_09, rates[11] AS month_10, rates[12] AS month_11,
    rates[13] AS month_12, rates[14] AS month_13, rates[15] AS month_14,
    rates[16] AS month_15, rates[17] AS month_16, rates[18] AS month_17,
    rates[19] AS month_18, rates[20] AS month_19, rates[21] AS month_20,
    rates[22] AS month_21, rates[23] AS month_22, rates[24] AS month_23,
    rates[25] AS month_24
FROM (
    SELECT
        cohort_month, acquisition_channel_id, cohort_starting_customers,
        list(retention_rate ORDER BY cohort_month_index) AS rates
    FROM framed_cohort_matrix
    GROUP BY ALL
)
