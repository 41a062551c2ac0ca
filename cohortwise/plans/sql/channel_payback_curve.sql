WITH pooled AS (
    SELECT
        acquisition_channel_id, cohort_month_index,
        count(*) AS cohorts,
        sum(cohort_starting_customers)::bigint AS customers,
        sum(cumulative_net_margin)::double / customers AS cumulative_ltv,
        sum(channel_cac * cohort_starting_customers) / customers AS weighted_cac,
        if(weighted_cac > 0, cumulative_ltv / weighted_cac, NULL) AS ltv_to_cac_ratio
    FROM framed_cohort_matrix
    GROUP BY 1, 2
)
SELECT
    *,
    cumulative_ltv - lag(cumulative_ltv) OVER ageing AS marginal_ltv,
    ltv_to_cac_ratio - lag(ltv_to_cac_ratio) OVER ageing AS marginal_ltv_to_cac
FROM pooled
WINDOW ageing AS (PARTITION BY acquisition_channel_id ORDER BY cohort_month_index)
