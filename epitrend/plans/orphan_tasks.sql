-- Winners without draws or summaries, and draws or summaries without a document.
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
SELECT DISTINCT job_id, task_id, 'no_samples' AS issue FROM winners w
    WHERE NOT EXISTS (SELECT 1 FROM samples s WHERE s.job_id = w.job_id AND s.task_id = w.task_id)
UNION ALL
SELECT DISTINCT job_id, task_id, 'no_summaries' FROM winners w
    WHERE NOT EXISTS (SELECT 1 FROM summaries s WHERE s.job_id = w.job_id AND s.task_id = w.task_id)
UNION ALL
SELECT DISTINCT job_id, task_id, 'samples_without_document' FROM samples s
    WHERE NOT EXISTS (SELECT 1 FROM run_metadata m WHERE m.job_id = s.job_id AND m.task_id = s.task_id)
UNION ALL
SELECT DISTINCT job_id, task_id, 'summaries_without_document' FROM summaries s
    WHERE NOT EXISTS (SELECT 1 FROM run_metadata m WHERE m.job_id = s.job_id AND m.task_id = s.task_id)
