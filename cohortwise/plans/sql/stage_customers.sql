SELECT
    customer_id,
    signup_timestamp,
    date_trunc('month', signup_timestamp)::date AS signup_month,
    lower(regexp_replace(acquisition_channel_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'))
        AS acquisition_channel_id,
    upper(regexp_replace(country_code, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS country_code
FROM raw_customers
WHERE customer_id IS NOT NULL
