-- The default look-back period and the requested ones, with their cutoff days.
SELECT years_back, DATE '2025-01-01' - 365 * years_back AS cutoff
FROM (SELECT years_back FROM report_requests WHERE years_back IS NOT NULL UNION SELECT 5)
