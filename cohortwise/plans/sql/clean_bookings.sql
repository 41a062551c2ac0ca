SELECT
    spend_month,
    lower(regexp_replace(acquisition_channel_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'))
        AS acquisition_channel_id,
    try_cast(marketing_spend::varchar AS decimal(12, 2)) AS marketing_spend
FROM raw_channel_spend
