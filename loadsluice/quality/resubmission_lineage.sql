-- resubmission_lineage in DuckDB's SQL, against which the Spark query is tested.
WITH RECURSIVE traced AS (
    SELECT load_id, load_id AS root_load_id, 0 AS depth
    FROM loads
    WHERE replaces_load_id IS NULL OR replaces_load_id NOT IN (SELECT load_id FROM loads)
    UNION ALL
    SELECT loads.load_id, root_load_id, depth + 1
    FROM loads JOIN traced ON loads.replaces_load_id = traced.load_id
)
SELECT
    load_id, root_load_id, depth,
    nullif(count(root_load_id) OVER (PARTITION BY root_load_id), 0) AS family_size,
    load_id IN (SELECT replaces_load_id FROM loads WHERE replaces_load_id <> load_id) AS is_replaced
FROM loads LEFT JOIN traced USING (load_id)
