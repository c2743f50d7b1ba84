-- uses: quarterly_flows
WITH changes AS (
    SELECT cik, q.end_date, arg_max(q.value - p.value, p.end_date) AS change
    FROM quarterly_flows q JOIN quarterly_flows p USING (cik, metric)
    WHERE metric = 'net_income' AND q.end_date - p.end_date BETWEEN 355 AND 375 GROUP BY ALL
)
SELECT c.cik, c.end_date, c.change, count(h.change)::INT AS history_quarters,
       IF(count(h.change) >= 4 AND count(DISTINCT h.change) > 1, c.change / stddev_samp(h.change), NULL) AS surprise
FROM changes c LEFT JOIN changes h ON h.cik = c.cik AND h.end_date BETWEEN c.end_date - 750 AND c.end_date - 1
GROUP BY c.cik, c.end_date, c.change
