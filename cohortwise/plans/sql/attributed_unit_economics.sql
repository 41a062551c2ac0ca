WITH models AS (
    SELECT unnest(['recorded', 'first_touch', 'last_touch', 'linear']) AS attribution_model
), touches AS (
    SELECT
        customer_id,
        visits.acquisition_channel_id AS touched,
        row_number() OVER (PARTITION BY customer_id ORDER BY visit_timestamp, visit_id) AS place,
        count(*) OVER (PARTITION BY customer_id) AS places
    FROM attribute_utm AS visits
    JOIN resolved_customers USING (customer_id)
    WHERE visit_timestamp <= signup_timestamp
), credits AS (
    SELECT
        attribution_model,
        if(place IS NULL, acquisition_channel_id, touched) AS channel,
        CASE
            WHEN place IS NULL THEN 1
            WHEN attribution_model = 'first_touch' THEN (place = 1)::int
            WHEN attribution_model = 'last_touch' THEN (place = places)::int
            ELSE 1 / places
        END AS credit,
        lifetime_margin_total AS margin
    FROM (SELECT * FROM customer_survival_input, models) AS buyers
    LEFT JOIN touches
        ON touches.customer_id = buyers.customer_id AND attribution_model != 'recorded'
)
SELECT
    attribution_model,
    channel AS acquisition_channel_id,
    ifnull(sum(credit), 0) AS attributed_customers,
    ifnull(sum(credit * margin), 0) AS attributed_margin,
    ifnull(sum(spent), 0)::decimal(18, 2) AS total_spend,
    total_spend::double / nullif(attributed_customers, 0) AS cac,
    attributed_margin / nullif(attributed_customers, 0) AS ltv,
    if(cac > 0, ltv / cac, NULL) AS ltv_to_cac_ratio
FROM (
    SELECT * FROM credits WHERE credit > 0
    UNION ALL BY NAME
    SELECT attribution_model, acquisition_channel_id AS channel, total_spend AS spent
    FROM blended_cac, models
)
GROUP BY 1, 2
