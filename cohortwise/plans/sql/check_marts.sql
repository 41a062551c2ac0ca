SELECT * FROM check_cohort_mart UNION ALL SELECT * FROM check_survival_input
