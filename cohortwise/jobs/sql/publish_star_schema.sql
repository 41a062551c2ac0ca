WITH calendar AS (
    SELECT
        unnest(generate_series(min(order_timestamp::date), max(order_timestamp::date), to_days(1)))
            ::date AS calendar_date
    FROM fact_order_transactions
)
SELECT
    calendar_date,
    monthname(calendar_date) AS month_name,
    month(calendar_date)::int AS month_number,
    quarter(calendar_date)::int AS calendar_quarter,
    year(calendar_date)::int AS calendar_year,
    count(order_id) AS orders,
    count(order_id) - count(channel_name) AS unlisted_channel_orders,
    ifnull(sum(columns('^gross_|^discount_')), 0)::decimal(18, 2)
FROM calendar
LEFT JOIN fact_order_transactions ON order_timestamp::date = calendar_date
LEFT JOIN dim_acquisition_channel USING (acquisition_channel_id)
GROUP BY calendar_date
