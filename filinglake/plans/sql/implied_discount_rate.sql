-- uses: dcf_valuation
WITH RECURSIVE targets AS (
    SELECT cik, growth, val AS market_value, val / free_cash AS paid
    FROM dcf_valuation JOIN valid_feed USING (cik)
    WHERE taxonomy = 'dei' AND tag = 'EntityPublicFloat' AND unit = 'USD' AND val > 0
    QUALIFY row_number() OVER (PARTITION BY cik ORDER BY end_date DESC, filed DESC, record_id DESC) = 1
), search(cik, step, rate) AS (
    SELECT cik, 0, 1.02::DOUBLE FROM targets
    UNION ALL
    SELECT cik, step + 1, rate + pow(0.5, step + 1) * IF(paid < list_sum(
        [pow((1 + growth) / (1 + rate), t) * IF(t = 5, 1 + 1.02 / (rate - 0.02), 1) FOR t IN range(1, 6)]), 1, -1)
    FROM search JOIN targets USING (cik) WHERE step < 50
)
SELECT cik, market_value,
       CASE WHEN rate < 0.025 THEN 'below_range' WHEN rate > 1 THEN 'above_range' ELSE 'solved' END AS status,
       IF(status = 'solved', rate, NULL) AS implied_rate
FROM search JOIN targets USING (cik) WHERE step = 50
