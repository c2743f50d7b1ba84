-- uses: metric_records, lookbacks
SELECT *, row_number() OVER (
    PARTITION BY cik, years_back
    ORDER BY fiscal_year DESC NULLS LAST, fiscal_period DESC NULLS LAST, metric_pos, record_pos)::INT AS seq
FROM metric_records JOIN lookbacks ON filed_date > cutoff
WHERE priority = 0 AND value IS NOT NULL AND end_date IS NOT NULL
