-- uses: fallback_tag_facts
SELECT f.fiscal_year, m.metric, count(DISTINCT cik) AS companies,
       count(DISTINCT cik) FILTER (f.metric = m.metric AND priority = 0) AS with_preferred,
       count(DISTINCT cik) FILTER (f.metric = m.metric AND priority != 0) AS with_alternate,
       (with_preferred + with_alternate) / companies AS coverage
FROM fallback_tag_facts f, (SELECT DISTINCT metric FROM metric_tags) m
WHERE fiscal_period = 'FY' AND fiscal_year IS NOT NULL
GROUP BY f.fiscal_year, m.metric
