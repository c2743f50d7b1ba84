-- What each company with both downloads has in each look-back period.
-- uses: filings_by_lookback, facts_by_lookback, flaws_by_lookback
SELECT c.cik, l.years_back,
       (SELECT count(*) FROM facts_by_lookback x
        WHERE x.cik = c.cik AND x.years_back = l.years_back) AS financial_records,
       (SELECT count(*) FROM filings_by_lookback x
        WHERE x.cik = c.cik AND x.years_back = l.years_back) AS filings_count,
       (SELECT count(*) FROM flaws_by_lookback x WHERE x.cik = c.cik AND x.years_back = l.years_back) AS rejected
FROM (SELECT cik FROM submission_payloads INTERSECT SELECT cik FROM facts_payloads) c, lookbacks l
