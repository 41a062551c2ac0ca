WITH all_points (curve_family, acquisition_channel_id, curve, t, level) AS (
    SELECT
        'planned', acquisition_channel_id, segment_id::varchar, tenure_month_t,
        survival_probability_s_t
    FROM survival_curves
    UNION ALL
    SELECT 'kaplan_meier', acquisition_channel_id, '', tenure_month_t, survival_probability_s_t
    FROM kaplan_meier_curves
    UNION ALL
    SELECT
        'cohort_retention', acquisition_channel_id, cohort_month::varchar, cohort_month_index,
        retention_rate
    FROM framed_cohort_matrix
), judged AS (
    SELECT
        *,
        (level BETWEEN 0 AND 1) IS NOT TRUE AS outside,
        level - lag(level) OVER along > 1e-12 AS rose
    FROM all_points
    WINDOW along AS (PARTITION BY curve_family, acquisition_channel_id, curve ORDER BY t)
)
SELECT
    curve_family, acquisition_channel_id,
    count(DISTINCT curve) AS curves,
    count(*) AS points,
    count(*) FILTER (outside) AS out_of_bounds,
    count(*) FILTER (rose) AS rises,
    count(DISTINCT curve) FILTER (outside OR rose) AS failing_curves
FROM judged
GROUP BY ALL
