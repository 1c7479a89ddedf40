-- Stored trend history after an update: growth probability per week from its winners only.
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
SELECT w.production_date, s.geo_value, s.disease, s.reference_date,
    CAST(SUM(CASE WHEN s.value > 1 OR isnan(s.value) THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS p_growing,
    CASE
        WHEN p_growing > 0.9 AND p_growing <= 1.0 THEN 'Growing'
        WHEN p_growing > 0.75 AND p_growing <= 0.9 THEN 'Likely Growing'
        WHEN p_growing > 0.25 AND p_growing <= 0.75 THEN 'Not Changing'
        WHEN p_growing > 0.10 AND p_growing <= 0.25 THEN 'Likely Declining'
        WHEN p_growing >= 0.0 AND p_growing <= 0.10 THEN 'Declining'
    END AS five_cat_p_growing
FROM samples s JOIN winners w ON s.job_id = w.job_id AND s.task_id = w.task_id
WHERE s._variable = 'Rt'
GROUP BY ALL
