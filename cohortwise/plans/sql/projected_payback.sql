SELECT
    *,
    if(cac > 0, cumulative_dcf_ltv / cac, NULL) AS dcf_ltv_to_cac_ratio,
    (cac <= greatest(cumulative_undiscounted_ltv, 0))::int AS undiscounted_payback_flag,
    (cac <= greatest(cumulative_dcf_ltv, 0))::int AS dcf_payback_flag
FROM cumulative_projection
