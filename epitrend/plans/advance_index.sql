-- Current index after the 2025-01-29 production release, run on 2025-01-30.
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
winners AS (
    SELECT * FROM parsed
    WHERE instant BETWEEN TIMESTAMP '2024-09-01 00:00:00' AND TIMESTAMP '2025-07-01 00:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY disease, geo_value, production_date
        ORDER BY instant DESC, job_id DESC, task_id DESC) = 1
),
latest AS (
    SELECT DISTINCT ON (release_date) version, release_date, run_date
    FROM index_versions
    WHERE (created_at, version) = (SELECT max((created_at, version)) FROM index_versions)
),
upd AS (
    SELECT DATE '2025-01-31' AS release_date, min(CAST(instant AS DATE)) AS run_date
    FROM winners WHERE production_date = DATE '2025-01-29'
)
SELECT coalesce(u.release_date, l.release_date) AS release_date, coalesce(u.run_date, l.run_date) AS run_date
FROM latest l FULL JOIN upd u ON l.release_date = u.release_date
