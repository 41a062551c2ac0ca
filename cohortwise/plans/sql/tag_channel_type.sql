SELECT * FROM assign_cohorts LEFT JOIN dim_acquisition_channel USING (acquisition_channel_id)
