-- late_deliveries in DuckDB's SQL, against which the Spark query is tested.
WITH expected AS (
    SELECT
        division_id, cycle_no, specs.source_name,
        timezone('UTC', TIMESTAMP '2024-02-01' + to_months(cycle_no)
            + to_hours(late_arrival_window_hours)) AS due_at,
        min(landed_at) AS first_landed_at
    FROM (SELECT *, unnest((SELECT list(source_name) FROM source_specs)) AS source_name FROM loads)
    JOIN source_specs AS specs USING (source_name)
    LEFT JOIN deliveries USING (load_id, source_name)
    GROUP BY ALL
)
SELECT
    division_id, cycle_no, source_name,
    CASE WHEN first_landed_at IS NULL THEN 'never' ELSE 'late' END AS arrival,
    due_at, first_landed_at,
    (epoch_us(first_landed_at) - epoch_us(due_at)) / 3.6e9 AS hours_late
FROM expected
WHERE first_landed_at IS NULL OR first_landed_at > due_at
