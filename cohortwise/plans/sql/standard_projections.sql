SELECT
    *,
    exp(-pow(0.38 * hazard_mult * t, 0.82)) AS s,
    if(t = 0, m0, s * aov_margin) AS margin,
    sum(margin) OVER so_far AS nominal,
    sum(margin * pow(1.12, -t / 12)) OVER so_far AS discounted
FROM (SELECT *, unnest(range(25))::int AS t FROM standard_plans)
WINDOW so_far AS (PARTITION BY acquisition_channel_id ORDER BY t)
