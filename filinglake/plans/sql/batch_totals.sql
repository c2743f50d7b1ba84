-- uses: batch_ledger
SELECT count(*) AS entries, count(*) - count(error) AS successes, count(error) AS failures,
       count(*) FILTER (error = 'unresolved') AS unresolved, count(*) FILTER (error = 'missing_input') AS missing_input,
       count(*) FILTER (error = 'bad_input') AS bad_input, count(*) FILTER (error = 'no_facts') AS no_facts,
       coalesce(sum(financial_records), 0)::BIGINT AS financial_records,
       coalesce(sum(filings_count), 0)::BIGINT AS filings_count
FROM batch_ledger
