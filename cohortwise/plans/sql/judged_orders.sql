-- Raw orders with one flag per rule that they pass. NaN is found with isnan, because Parquet
-- statistics leave it out and would let a comparison with it be optimized away.
SELECT
    raw_orders.*,
    known IS TRUE AS customer_exists,
    (order_timestamp >= earliest) IS TRUE AS order_after_signup,
    if(isnan(gross_order_value), NULL, gross_order_value) AS gross,
    (gross > 0) IS TRUE AS gross_positive,
    (discount_amount >= 0 AND NOT isnan(discount_amount)) IS TRUE AS discount_not_negative,
    (cogs_amount >= 0 AND NOT isnan(cogs_amount)) IS TRUE AS cogs_not_negative,
    (discount_amount <= gross AND NOT isnan(discount_amount)) IS TRUE AS discount_within_gross,
    (refund_amount <= gross AND NOT isnan(refund_amount)) IS TRUE AS refund_within_gross,
    gross_positive AND discount_not_negative AND cogs_not_negative AND discount_within_gross
        AND refund_within_gross AS amounts_sound
FROM raw_orders
LEFT JOIN (
    SELECT customer_id, true AS known, min(signup_timestamp) AS earliest
    FROM raw_customers
    GROUP BY customer_id
) USING (customer_id)
