-- Every draw of the winning runs of the default window, repeats kept.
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
)
SELECT s.job_id, s.task_id, s.geo_value, s.disease, s.reference_date, s.time,
    s._variable, s._chain, s._iteration, s._draw, s.value
FROM samples s
WHERE EXISTS (SELECT 1 FROM winners w WHERE w.job_id = s.job_id AND w.task_id = s.task_id)
