-- uses: findings_by_lookback
SELECT cik, row_number() OVER (PARTITION BY cik ORDER BY type = 'error', type = 'warning', rule, place)::INT AS seq,
       rule, fiscal_year, status, type, message
FROM findings_by_lookback WHERE years_back = 5
