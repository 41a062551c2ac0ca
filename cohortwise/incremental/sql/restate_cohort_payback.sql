SELECT
    cohort_month, acquisition_channel_id, cohort_month_index,
    CASE
        WHEN was.payback_status IS NULL THEN 'inserted'
        WHEN now.payback_status IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS change_type,
    was.active_retained_customers AS old_active_retained_customers,
    now.active_retained_customers AS new_active_retained_customers,
    was.cumulative_net_margin AS old_cumulative_net_margin,
    now.cumulative_net_margin AS new_cumulative_net_margin,
    was.channel_cac AS old_channel_cac,
    now.channel_cac AS new_channel_cac,
    was.payback_status AS old_payback_status,
    now.payback_status AS new_payback_status
FROM cohort_retention_payback AS was
FULL JOIN revised_payback_mart AS now
    USING (cohort_month, acquisition_channel_id, cohort_month_index)
WHERE was IS DISTINCT FROM now
