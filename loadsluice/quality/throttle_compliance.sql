-- throttle_compliance in DuckDB's SQL, against which the Spark query is tested.
WITH requests AS (
    SELECT *, epoch_us(lead(fetched_at) OVER page) - epoch_us(fetched_at) AS waited
    FROM (SELECT DISTINCT * FROM rate_pages)
    WINDOW page AS (PARTITION BY load_id, page_cursor ORDER BY fetched_at, request_id)
)
SELECT
    load_id,
    count(*) AS n_throttled,
    count(*) FILTER (WHERE waited / 1e6 < retry_after_s) AS n_early_retries,
    count(*) FILTER (WHERE waited IS NULL) AS n_abandoned,
    coalesce(sum(waited), 0)::DOUBLE / 1e6 AS waited_s
FROM requests
WHERE http_status = 429
GROUP BY load_id
