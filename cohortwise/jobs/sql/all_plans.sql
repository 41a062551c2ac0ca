-- Standard plans get stand-in ids that no segment can have.
SELECT * REPLACE (segment_id::varchar AS segment_id) FROM valuation_segments
UNION ALL BY NAME
SELECT acquisition_channel_id AS segment_id, * FROM standard_plans
