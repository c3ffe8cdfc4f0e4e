-- unmatched_deliveries in DuckDB's SQL, against which the Spark query is tested.
WITH payloads AS (
    SELECT load_id, source_name, true AS stored FROM sheet_tabs
    UNION SELECT load_id, source_name, true FROM csv_files
    UNION SELECT load_id, 'vendor_rate_catalog', true FROM rate_pages
    UNION SELECT load_id, 'vendor_claims_extract', true FROM claim_lines
), notices AS (
    SELECT DISTINCT load_id, source_name, true AS announced
    FROM deliveries WHERE source_name IS NOT NULL
), expected AS (
    SELECT load_id, unnest((SELECT list(source_name) FROM source_specs)) AS source_name FROM loads
)
SELECT
    load_id, source_name, division_id, cycle_no,
    CASE
        WHEN division_id IS NULL THEN 'unknown_load'
        WHEN source_kind IS NULL THEN 'undeclared_source'
        WHEN stored IS NULL AND announced IS NULL THEN 'never_sent'
        WHEN stored IS NULL THEN 'no_payload'
        WHEN announced IS NULL THEN 'no_notice'
    END AS problem,
    announced IS NOT NULL AS has_notice,
    stored IS NOT NULL AS has_payload
FROM payloads
FULL JOIN notices USING (load_id, source_name)
FULL JOIN expected USING (load_id, source_name)
LEFT JOIN loads USING (load_id)
LEFT JOIN source_specs USING (source_name)
WHERE problem IS NOT NULL
