-- The rows of amendment_risk, without the model's risk.
-- uses: annual_report_features
SELECT cik, accn, filed,
       EXISTS (SELECT 1 FROM valid_feed a
               WHERE a.cik = r.cik AND a.form = '10-K/A' AND a.fy = r.fiscal_year
                 AND a.filed - r.filed BETWEEN 0 AND 365) AS amended
FROM annual_report_features r WHERE filed >= DATE '2023-01-01'
