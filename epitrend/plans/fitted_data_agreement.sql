-- Observed values each 2025-01-29 winner was fitted to, against its own snapshot's counts.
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
rel AS (SELECT * FROM winners WHERE production_date = DATE '2025-01-29'),
fitted AS (
    SELECT s.job_id, s.task_id, s.geo_value, s.disease, s.reference_date, r.report_date, max(s.value) AS fitted
    FROM summaries s JOIN rel r ON s.job_id = r.job_id AND s.task_id = r.task_id
    WHERE s._variable = 'processed_obs_data' AND s.value IS NOT NULL
    GROUP BY ALL
),
counts AS (
    SELECT report_date, reference_date, geo_value,
        CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease,
        CAST(coalesce(sum(value), 0) AS BIGINT) AS observed
    FROM observations
    WHERE metric = 'count_ed_visits'
      AND (CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END) IN ('COVID-19', 'Influenza')
      AND report_date IN (SELECT report_date FROM rel)
    GROUP BY ALL
)
SELECT f.job_id, f.task_id, f.geo_value, f.disease, f.reference_date, f.report_date, f.fitted, c.observed,
    f.fitted - c.observed AS difference, coalesce(f.fitted = c.observed, false) AS matches
FROM fitted f LEFT JOIN counts c
  ON c.report_date = f.report_date AND c.reference_date = f.reference_date
 AND c.geo_value = f.geo_value AND c.disease = f.disease
