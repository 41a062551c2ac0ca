SELECT
    acquisition_channel_id,
    acquired_customers AS customers,
    ifnull(sum(gross_contribution_margin) FILTER (cohort_month_index = 0), 0)::double
        / acquired_customers AS m0,
    count(gross_contribution_margin) FILTER (cohort_month_index > 0) AS later_orders,
    ifnull(avg(gross_contribution_margin::double) FILTER (cohort_month_index > 0), 0) AS aov_margin,
    blended_cac AS cac
FROM fact_order_transactions
JOIN blended_cac USING (acquisition_channel_id)
GROUP BY acquisition_channel_id, acquired_customers, blended_cac
