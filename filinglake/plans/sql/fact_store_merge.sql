-- uses: payload_records, valid_feed
WITH base AS (
    SELECT cik, accn, taxonomy, tag, unit, coalesce(start_date, 'infinity') AS starts, end_date, val, filed
    FROM payload_records
    WHERE is_current AND accn IS NOT NULL AND val IS NOT NULL AND end_date IS NOT NULL AND filed IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cik, accn, taxonomy, tag, unit, start_date, end_date ORDER BY record_pos DESC) = 1
), feed AS (
    SELECT cik, accn, taxonomy, tag, unit, coalesce(start_date, 'infinity') AS starts, end_date, val, filed
    FROM valid_feed
    QUALIFY row_number() OVER (
        PARTITION BY cik, accn, taxonomy, tag, unit, start_date, end_date ORDER BY record_id DESC) = 1
)
SELECT cik, accn, taxonomy, tag, unit, nullif(starts, 'infinity') AS start_date, end_date,
       coalesce(feed.val, base.val) AS val, coalesce(feed.filed, base.filed) AS filed,
       CASE WHEN base.val IS NULL THEN 'inserted' WHEN feed.val IS NULL THEN 'kept'
            WHEN feed.val = base.val THEN 'confirmed' ELSE 'updated' END AS action
FROM base FULL JOIN feed USING (cik, accn, taxonomy, tag, unit, starts, end_date)
