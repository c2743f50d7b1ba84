-- uses: chosen_units
SELECT cik, tag AS metric_name, metric, unit, size::INT AS records, (listed - size)::INT AS passed_over
FROM chosen_units WHERE priority = 0
