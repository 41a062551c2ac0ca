SELECT
    CASE grouping(channel_type, acquisition_channel_id, country_code)
        WHEN 0 THEN 'country' WHEN 1 THEN 'channel' WHEN 3 THEN 'type' ELSE 'total'
    END AS grain,
    channel_type, acquisition_channel_id, channel_name, country_code,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    ifnull(sum(net_order_revenue), 0)::decimal(18, 2) AS net_revenue,
    ifnull(sum(gross_contribution_margin), 0)::decimal(18, 2) AS margin
FROM order_economics
JOIN tag_channel_type USING (customer_id)
GROUP BY ROLLUP (channel_type, (acquisition_channel_id, channel_name), country_code)
