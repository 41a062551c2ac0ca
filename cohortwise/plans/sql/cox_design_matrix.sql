SELECT
    customer_id, observed_duration_t, event_churned_e,
    m0_gross_order_value::double AS m0_gross_order_value,
    m0_discount_share,
    (acquisition_channel_id = 'direct')::double AS acquisition_channel_id_direct,
    (acquisition_channel_id = 'google_ads')::double AS acquisition_channel_id_google_ads,
    (acquisition_channel_id = 'meta_ads')::double AS acquisition_channel_id_meta_ads,
    (acquisition_channel_id = 'organic_search')::double AS acquisition_channel_id_organic_search
FROM customer_survival_input
WHERE m0_discount_share IS NOT NULL
    AND acquisition_channel_id
        IN ('creator_network', 'direct', 'google_ads', 'meta_ads', 'organic_search')
