SELECT received_day, coalesce(form, 'unknown') AS form, count(DISTINCT record_id) AS records,
       count(DISTINCT accn) AS filings, count(DISTINCT record_id) FILTER (received_day - filed > 2) AS late_records
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_day FROM fact_feed)
GROUP BY ALL
