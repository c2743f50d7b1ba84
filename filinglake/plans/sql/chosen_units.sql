-- The unit that is used for each dictionary tag in each company's current download.
-- uses: payload_units
SELECT fetch_id, cik, taxonomy, tag, unit, metric, metric_pos, priority, json_array_length(records) AS size,
       sum(size) OVER (PARTITION BY cik, tag) AS listed
FROM payload_units JOIN metric_tags USING (tag)
WHERE is_current AND taxonomy = 'us-gaap' AND json_type(records) = 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY cik, tag ORDER BY unit != 'USD', unit_pos) = 1
