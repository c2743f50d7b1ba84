-- The valid records of the feed, each once, with the metric of those that are us-gaap dictionary tags.
SELECT DISTINCT f.*, m.metric, m.priority, end_date - start_date AS days
FROM fact_feed f LEFT JOIN metric_tags m ON m.tag = IF(f.taxonomy = 'us-gaap', f.tag, NULL)
WHERE cik IS NOT NULL AND accn IS NOT NULL AND taxonomy IS NOT NULL AND f.tag IS NOT NULL AND unit IS NOT NULL
  AND val IS NOT NULL AND end_date <= filed
