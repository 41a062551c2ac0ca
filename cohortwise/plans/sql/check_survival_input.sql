SELECT
    'survival_bounds' AS check_name,
    count(*) AS rows_checked,
    count(*) FILTER (NOT (observed_duration_t >= 0 AND event_churned_e BETWEEN 0 AND 1))
        AS violations,
    min(observed_duration_t)::double AS lowest,
    max(observed_duration_t)::double AS highest
FROM customer_survival_input
