SELECT check_name, rows_checked, rows_checked - passed AS violations
FROM (
    SELECT count(*) AS rows_checked, count(nullif(columns('_positive|_negative|_within_'), false))
    FROM judged_orders
) UNPIVOT (passed FOR check_name IN (columns(* EXCLUDE (rows_checked))))
