-- uses: valid_feed
SELECT cik, fy AS fiscal_year, metric, unit, val AS value, filed, end_date, accn, record_id
FROM valid_feed WHERE priority = 0 AND fp = 'FY' AND fy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cik, fy, metric, unit ORDER BY filed DESC, end_date DESC, record_id DESC) = 1
