-- uses: quarterly_flows
SELECT cik, metric, q.end_date, min(t.end_date) AS first_end_date, sum(t.value) AS trailing_value,
       (count(*) FILTER (t.basis != 'reported'))::INT AS derived_quarters
FROM quarterly_flows q JOIN quarterly_flows t USING (cik, metric)
WHERE q.end_date - t.end_date BETWEEN 0 AND 300
GROUP BY ALL HAVING count(*) = 4
