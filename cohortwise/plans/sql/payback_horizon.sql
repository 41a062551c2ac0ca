WITH judged AS (
    SELECT
        *,
        channel_cac <= greatest(cumulative_margin_ltv, 0) AS recovered,
        lag(recovered, 1, false) OVER ageing AND NOT recovered AS slipped
    FROM cohort_retention_payback
    WINDOW ageing AS (PARTITION BY cohort_month, acquisition_channel_id ORDER BY cohort_month_index)
)
SELECT
    cohort_month, acquisition_channel_id, channel_cac,
    min(cohort_month_index) FILTER (recovered) AS payback_month,
    bool_or(slipped) AS payback_reversed,
    max(cohort_month_index) AS latest_index,
    arg_max(cumulative_margin_ltv, cohort_month_index) AS latest_ltv
FROM judged
GROUP BY ALL
