-- uses: revenue_disclosures
SELECT filing_url, kind, row_pos, cik, name, filing_date, source_section,
       max(value) FILTER (year = 2017) AS year_2017, max(value) FILTER (year = 2018) AS year_2018,
       max(value) FILTER (year = 2019) AS year_2019, max(value) FILTER (year = 2020) AS year_2020,
       max(value) FILTER (year = 2021) AS year_2021, max(value) FILTER (year = 2022) AS year_2022,
       max(value) FILTER (year = 2023) AS year_2023, max(value) FILTER (year = 2024) AS year_2024,
       (count(*) FILTER (year NOT BETWEEN 2017 AND 2024))::INT AS other_years
FROM revenue_disclosures GROUP BY ALL
