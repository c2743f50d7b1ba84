-- uses: revenue_shares
WITH regions AS (
    SELECT cik, year, total, regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS region, sum(value) AS value
    FROM revenue_shares WHERE kind = 'geographic' GROUP BY ALL
)
SELECT year, region, count(*) AS companies, avg(value / total) AS mean_share,
       count(*) FILTER (2 * value > total) AS majority_companies
FROM regions GROUP BY ALL
