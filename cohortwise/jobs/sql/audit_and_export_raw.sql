SELECT *, max(violations) OVER () = 0 AS exported
FROM (
    SELECT * FROM check_unique_keys
    UNION ALL SELECT * EXCLUDE (missing_customers) FROM check_foreign_keys
    UNION ALL SELECT * FROM check_order_amounts
    UNION ALL SELECT * FROM check_order_after_signup
)
