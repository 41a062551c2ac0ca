-- The standard plan of each main channel.
SELECT acquisition_channel_id, columns(* EXCLUDE (acquisition_channel_id))::double
FROM (
    VALUES
        ('organic_search', 0.65, 0.035, 46, 32, 0),
        ('direct', 0.78, 0.04, 44, 28, 0),
        ('google_ads', 1, 0.045, 42, 25, 46),
        ('meta_ads', 1.3, 0.05, 38, 22, 38),
        ('creator_network', 1.6, 0.06, 34, 18, 32)
) AS plans (acquisition_channel_id, hazard_mult, ci_width, m0, aov_margin, cac)
