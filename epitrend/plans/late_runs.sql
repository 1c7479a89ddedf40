-- Winners run after their release Friday, or uploaded more than an hour after the run.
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
flagged AS (
    SELECT job_id, task_id, disease, geo_value, production_date,
        production_date + CAST((5 - isodow(production_date) + 7) % 7 AS INTEGER) AS release_friday,
        CAST(instant AS DATE) AS run_date,
        epoch_us(created_at) - epoch_us(instant) AS upload_us
    FROM winners
)
SELECT job_id, task_id, disease, geo_value, production_date, release_friday,
    CAST(run_date - production_date AS INTEGER) AS lag_days,
    CASE WHEN run_date > release_friday THEN 'after_release'
         WHEN upload_us > 3600000000 THEN 'slow_upload' END AS reason
FROM flagged
WHERE run_date > release_friday OR upload_us > 3600000000
