SELECT
    param_id, acquisition_channel_id,
    count(*) AS segments,
    count(*) - count(dcf_payback_month) AS unrecovered_segments,
    sum(planned_customers * cac) AS acquisition_cost,
    sum(planned_customers * dcf_ltv) - acquisition_cost AS net_present_value,
    sum(if(dcf_ltv < cac, planned_customers * (cac - dcf_ltv), 0)) AS capital_at_risk
FROM scenario_valuation
JOIN valuation_segments USING (segment_id, acquisition_channel_id)
GROUP BY 1, 2
