SELECT * FROM cohort_retention_payback
