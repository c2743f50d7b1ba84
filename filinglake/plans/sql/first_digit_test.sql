-- uses: valid_feed
WITH amounts AS (
    SELECT DISTINCT cik, tag, start_date, end_date, val FROM valid_feed
    WHERE taxonomy = 'us-gaap' AND unit = 'USD' AND abs(val) >= 10
), shares AS (
    SELECT cik, count(*) AS amounts, avg(starts_with(abs(val)::VARCHAR, digit::VARCHAR)::INT) AS observed,
           log10(1 + 1 / digit) AS expected
    FROM amounts, range(1, 10) digits(digit) GROUP BY cik, digit
)
SELECT cik, amounts, avg(abs(observed - expected)) AS mean_abs_deviation,
       amounts * sum(pow(observed - expected, 2) / expected) AS chi_square
FROM shares WHERE amounts >= 100 GROUP BY cik, amounts
