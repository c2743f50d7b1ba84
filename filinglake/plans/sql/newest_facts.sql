-- uses: financial_facts
SELECT *, count(*) OVER (PARTITION BY cik) AS financial_records FROM financial_facts QUALIFY seq <= 20
