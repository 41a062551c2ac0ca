WITH typical AS (
    SELECT
        acquisition_channel_id, cohort_month_index AS age,
        median(period_net_margin::double / cohort_starting_customers) AS gain
    FROM framed_cohort_matrix
    GROUP BY ALL
), reached AS (
    SELECT
        cohort_month, acquisition_channel_id, cohort_month_index, false AS is_projected,
        channel_cac, cumulative_net_margin::double / cohort_starting_customers AS cumulative_ltv
    FROM framed_cohort_matrix
), ahead AS (
    SELECT
        cohort_month, acquisition_channel_id, age, true, channel_cac,
        cumulative_ltv + sum(gain) OVER ageing
    FROM (
        SELECT DISTINCT ON (cohort_month, acquisition_channel_id) *
        FROM reached
        ORDER BY cohort_month_index DESC
    )
    JOIN typical USING (acquisition_channel_id)
    WHERE age > cohort_month_index
    WINDOW ageing AS (PARTITION BY cohort_month, acquisition_channel_id ORDER BY age)
)
SELECT *, if(channel_cac > 0, cumulative_ltv / channel_cac, NULL) AS ltv_to_cac_ratio
FROM (SELECT * FROM reached UNION ALL SELECT * FROM ahead)
