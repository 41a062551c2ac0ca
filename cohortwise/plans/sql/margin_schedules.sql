SELECT segment_id, cac, list(expected_period_margin ORDER BY forecast_month_t) AS margins
FROM expected_margin
GROUP BY ALL
