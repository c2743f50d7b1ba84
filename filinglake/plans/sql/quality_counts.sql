-- uses: quality_report
SELECT cik, count(*) FILTER (type = 'check') AS checks, count(*) FILTER (type = 'warning') AS warnings,
       count(*) FILTER (type = 'error') AS errors
FROM quality_report GROUP BY cik
