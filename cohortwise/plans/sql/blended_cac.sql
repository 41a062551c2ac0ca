SELECT
    acquisition_channel_id,
    ifnull(buyers, 0) AS acquired_customers,
    ifnull(spent, 0)::decimal(18, 2) AS total_spend,
    total_spend::double / buyers AS blended_cac
FROM (SELECT acquisition_channel_id, count(*) AS buyers FROM assign_cohorts GROUP BY ALL)
FULL JOIN (
    SELECT acquisition_channel_id, sum(marketing_spend) AS spent
    FROM stage_channel_spend
    GROUP BY ALL
) USING (acquisition_channel_id)
WHERE acquisition_channel_id IS NOT NULL
