-- uses: filing_positions, lookbacks
SELECT *, row_number() OVER (PARTITION BY cik, years_back ORDER BY filing_date DESC, source_pos)::INT AS seq
FROM filing_positions JOIN lookbacks ON filing_date > cutoff
WHERE is_current AND is_periodic AND filing_url IS NOT NULL
