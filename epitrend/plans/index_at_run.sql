-- The index version in force when each run finished, and the run date it lists for the run's release.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(run_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})') THEN
            try_cast(substr(run_at, 1, 10) || ' ' || substr(run_at, 12, 8) AS TIMESTAMP)
            - to_minutes(CASE WHEN run_at LIKE '%Z' THEN 0
                ELSE (CASE WHEN substr(run_at, 20, 1) = '-' THEN -1 ELSE 1 END)
                     * (try_cast(substr(run_at, 21, 2) AS INTEGER) * 60 + try_cast(right(run_at, 2) AS INTEGER)) END)
        END AS instant
    FROM run_metadata
),
ran AS (SELECT DISTINCT job_id, task_id, disease, geo_value, production_date, instant AS run_at FROM parsed WHERE instant IS NOT NULL),
versions AS (SELECT created_at, max(version) AS version FROM index_versions GROUP BY created_at)
SELECT r.*, v.version, r.production_date + CAST((12 - dayofweek(r.production_date)) % 7 AS INTEGER) AS release_date, i.run_date AS listed_run_date
FROM ran r ASOF LEFT JOIN versions v ON r.run_at >= v.created_at
LEFT JOIN (SELECT DISTINCT * FROM index_versions) i ON i.version = v.version AND i.created_at = v.created_at
  AND i.release_date = r.production_date + CAST((12 - dayofweek(r.production_date)) % 7 AS INTEGER)
