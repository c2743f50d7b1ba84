-- Every unit of every tag in every readable download, with its records.
-- uses: facts_payloads
WITH taxonomies AS (
    SELECT * EXCLUDE (payload), unnest(json_keys(payload, '$.facts')) AS taxonomy,
           unnest(json_extract(payload, '$.facts.*')) AS tags
    FROM facts_payloads
), tags AS (
    SELECT * EXCLUDE (tags), unnest(json_keys(tags)) AS tag, unnest(json_extract(tags, '$.*')) AS concept
    FROM taxonomies
)
SELECT * EXCLUDE (concept), generate_subscripts(json_keys(concept, '$.units'), 1) AS unit_pos,
       unnest(json_keys(concept, '$.units')) AS unit, unnest(json_extract(concept, '$.units.*')) AS records
FROM tags
