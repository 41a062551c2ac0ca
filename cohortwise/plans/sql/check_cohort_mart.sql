SELECT
    'retention_bounds' AS check_name,
    count(*) AS rows_checked,
    count(*) FILTER (retention_rate NOT BETWEEN 0 AND 1) AS violations,
    min(retention_rate) AS lowest,
    max(retention_rate) AS highest
FROM cohort_retention_payback
UNION ALL
SELECT
    'cumulative_not_null', count(*),
    count(*) - count(cumulative_net_margin + cumulative_margin_ltv),
    min(cumulative_net_margin), max(cumulative_net_margin)
FROM cohort_retention_payback
UNION ALL
SELECT
    'cohort_size_positive', count(*), count(*) FILTER (cohort_starting_customers < 1),
    min(cohort_starting_customers), max(cohort_starting_customers)
FROM cohort_retention_payback
