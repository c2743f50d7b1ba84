-- uses: valid_feed
WITH periods AS (
    SELECT cik, metric, start_date, end_date, days, val::DECIMAL(38, 6) AS val FROM valid_feed
    WHERE unit = 'USD' AND start_date IS NOT NULL
      AND metric IN ('revenue', 'operating_income', 'net_income', 'ocf', 'icf', 'fcf', 'capex')
    QUALIFY row_number() OVER (
        PARTITION BY cik, metric, start_date, end_date ORDER BY priority, filed DESC, record_id DESC) = 1
), candidates AS (
    SELECT cik, metric, end_date, val AS value, 'reported' AS basis, 1 AS place, start_date, NULL AS earlier_end
    FROM periods WHERE days BETWEEN 80 AND 100
    UNION ALL
    SELECT cik, metric, p.end_date, p.val - e.val, 'difference', 2, start_date, e.end_date
    FROM periods p JOIN periods e USING (cik, metric, start_date) WHERE p.end_date - e.end_date BETWEEN 80 AND 100
    UNION ALL
    SELECT cik, metric, y.end_date, y.val - sum(q.val), 'remainder', 3, y.start_date, NULL
    FROM periods y JOIN periods q USING (cik, metric)
    WHERE y.days BETWEEN 350 AND 380 AND q.days BETWEEN 80 AND 100
      AND q.start_date >= y.start_date AND q.end_date <= y.end_date
    GROUP BY cik, metric, y.start_date, y.end_date, y.val HAVING count(*) = 3
)
SELECT cik, metric, end_date, value, basis FROM candidates
QUALIFY row_number() OVER (PARTITION BY cik, metric, end_date ORDER BY place, start_date DESC, earlier_end DESC) = 1
