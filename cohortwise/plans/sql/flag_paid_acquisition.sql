SELECT *, (acquisition_channel_id IN ('meta_ads', 'google_ads')) IS TRUE AS is_paid_acquisition
FROM resolved_customers
