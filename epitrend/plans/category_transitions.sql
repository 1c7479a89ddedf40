-- Final-point category of each jurisdiction in week P - 7 against week P, counted per disease.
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
finals AS (
    SELECT s.job_id, s.task_id, max(s.reference_date) AS final_datapoint
    FROM summaries s JOIN winners w ON s.job_id = w.job_id AND s.task_id = w.task_id
    WHERE s._variable = 'processed_obs_data' AND s.value IS NOT NULL
    GROUP BY ALL
),
final_p AS (
    SELECT s.job_id, s.task_id,
        CAST(SUM(CASE WHEN s.value > 1 OR isnan(s.value) THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS p_growing
    FROM samples s JOIN finals f ON s.job_id = f.job_id AND s.task_id = f.task_id AND s.reference_date = f.final_datapoint
    WHERE s._variable = 'Rt'
    GROUP BY ALL
),
cats AS (
    SELECT w.*, f.final_datapoint, p.p_growing,
        CASE
            WHEN p.p_growing > 0.9 AND p.p_growing <= 1.0 THEN 'Growing'
            WHEN p.p_growing > 0.75 AND p.p_growing <= 0.9 THEN 'Likely Growing'
            WHEN p.p_growing > 0.25 AND p.p_growing <= 0.75 THEN 'Not Changing'
            WHEN p.p_growing > 0.10 AND p.p_growing <= 0.25 THEN 'Likely Declining'
            WHEN p.p_growing >= 0.0 AND p.p_growing <= 0.10 THEN 'Declining'
        END AS category
    FROM winners w
    JOIN finals f ON w.job_id = f.job_id AND w.task_id = f.task_id
    LEFT JOIN final_p p ON w.job_id = p.job_id AND w.task_id = p.task_id
)
SELECT a.disease, b.category AS from_category, a.category AS to_category, count(*) AS jurisdiction_weeks
FROM cats a JOIN cats b
  ON a.disease = b.disease AND a.geo_value = b.geo_value AND b.production_date = a.production_date - 7
WHERE a.category IS NOT NULL AND b.category IS NOT NULL
GROUP BY ALL
