-- uses: ticker_resolution
SELECT ticker, status, count(*) AS requests FROM ticker_resolution WHERE status != 'resolved' GROUP BY ALL
