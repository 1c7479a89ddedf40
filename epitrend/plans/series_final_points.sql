-- Where each winner's observed data and estimates end.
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
ends AS (
    SELECT s.job_id, s.task_id,
        max(CASE WHEN _variable = 'processed_obs_data' AND value IS NOT NULL THEN s.reference_date END) AS final_datapoint,
        max(CASE WHEN _variable <> 'processed_obs_data' THEN s.reference_date END) AS last_estimate
    FROM summaries s JOIN winners w ON s.job_id = w.job_id AND s.task_id = w.task_id
    GROUP BY ALL
)
SELECT w.job_id, w.task_id, w.disease, w.geo_value, w.production_date,
    e.final_datapoint, e.last_estimate,
    CAST(w.production_date - e.final_datapoint AS INTEGER) AS days_short
FROM winners w LEFT JOIN ends e ON w.job_id = e.job_id AND w.task_id = e.task_id
