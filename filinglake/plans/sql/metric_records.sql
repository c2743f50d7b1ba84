-- The records of the chosen units, sound or not.
-- uses: payload_records, chosen_units
SELECT cik, tag AS metric_name, record_pos, metric, metric_pos, priority, val AS value, unit, fy AS fiscal_year,
       fp AS fiscal_period, form, filed AS filed_date, end_date, frame, accn AS accession_number
FROM payload_records JOIN chosen_units USING (fetch_id, cik, taxonomy, tag, unit)
