SELECT
    acquisition_channel_id,
    count(*) AS rows_checked,
    count(*) FILTER (excess > 0) AS violations,
    count(DISTINCT segment_id) FILTER (excess > 0) AS violating_segments,
    min(forecast_month_t) FILTER (excess > 0) AS earliest_violation_month,
    try_cast(max(excess) FILTER (excess > 0) AS decimal(18, 2)) AS largest_excess
FROM (SELECT *, cumulative_dcf_ltv - cumulative_undiscounted_ltv AS excess FROM dcf_ltv_projections)
GROUP BY ALL
