-- uses: valid_feed
SELECT DISTINCT f.record_id, f.cik, f.tag, f.val,
       CASE WHEN v.metric IS NOT NULL THEN 'accepted'
            WHEN v.record_id IS NOT NULL THEN 'unmapped'
            WHEN f.cik || f.accn || f.taxonomy || f.tag || f.unit || f.val || f.end_date || f.filed IS NULL
                THEN 'missing_field'
            ELSE 'future_period' END AS outcome,
       v.metric
FROM fact_feed f LEFT JOIN valid_feed v ON v.record_id = f.record_id
