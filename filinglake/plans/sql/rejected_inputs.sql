-- uses: flaws_by_lookback
SELECT source, cik, tag, pos, reason FROM flaws_by_lookback WHERE years_back = 5
