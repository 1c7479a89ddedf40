-- Status of every metadata document and the smallest other path holding the same task.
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
status AS (
    SELECT *,
        CASE
            WHEN job_id IS NULL OR task_id IS NULL OR disease IS NULL OR geo_value IS NULL OR production_date IS NULL THEN 'missing_field'
            WHEN run_at IS NULL THEN 'null_run_at'
            WHEN regexp_full_match(run_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN 'no_offset'
            WHEN instant IS NULL THEN 'bad_run_at'
            ELSE 'ok'
        END AS status
    FROM parsed
)
SELECT a.path, a.job_id, a.task_id, a.status,
    CASE WHEN a.status = 'ok' THEN a.instant END AS run_at_utc,
    (SELECT min(b.path) FROM run_metadata b
     WHERE b.job_id = a.job_id AND b.task_id = a.task_id AND b.path <> a.path) AS duplicate_of
FROM status a
