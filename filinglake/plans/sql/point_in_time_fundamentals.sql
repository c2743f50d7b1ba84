-- uses: valid_feed
WITH quarter_ends AS (
    SELECT last_day(DATE '2017-03-01' + to_months(3 * n::INT)) AS as_of FROM range(32) quarters(n)
)
SELECT cik, metric, as_of, val AS value, end_date, filed, accn
FROM valid_feed JOIN quarter_ends ON filed <= as_of AND end_date >= as_of - 550
WHERE unit = 'USD' AND metric IN ('assets', 'liabilities', 'equity', 'cash')
QUALIFY row_number() OVER (
    PARTITION BY cik, metric, as_of ORDER BY end_date DESC, priority, filed DESC, record_id DESC) = 1
