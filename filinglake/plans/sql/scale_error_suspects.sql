-- uses: valid_feed
SELECT record_id, cik, accn, tag, unit, end_date, val, median(abs(val)::DOUBLE) OVER series AS typical,
       abs(val) / typical AS ratio
FROM valid_feed WHERE val != 0
WINDOW series AS (PARTITION BY cik, taxonomy, tag, unit)
QUALIFY count(*) OVER series >= 8 AND round(ratio, 9) >= 300
