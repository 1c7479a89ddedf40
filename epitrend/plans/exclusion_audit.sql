-- Wide review rows each exclusion of release 2025-01-31 withholds.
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
grouped AS (
    SELECT s.job_id, s.task_id, s.reference_date,
        max(value) FILTER (WHERE _variable = 'Rt' AND round(_width, 2) = 0.95) AS rt_median,
        max(_lower) FILTER (WHERE _variable = 'Rt' AND round(_width, 2) = 0.95) AS rt_lower,
        max(_upper) FILTER (WHERE _variable = 'Rt' AND round(_width, 2) = 0.95) AS rt_upper,
        max(value) FILTER (WHERE _variable = 'expected_obs_cases' AND round(_width, 2) = 0.95) AS expected_obs_cases_median,
        max(_lower) FILTER (WHERE _variable = 'expected_obs_cases' AND round(_width, 2) = 0.95) AS expected_obs_cases_lower,
        max(_upper) FILTER (WHERE _variable = 'expected_obs_cases' AND round(_width, 2) = 0.95) AS expected_obs_cases_upper,
        max(value) FILTER (WHERE _variable = 'expected_nowcast_cases' AND round(_width, 2) = 0.95) AS pp_nowcast_median,
        max(_lower) FILTER (WHERE _variable = 'expected_nowcast_cases' AND round(_width, 2) = 0.95) AS pp_nowcast_lower,
        max(_upper) FILTER (WHERE _variable = 'expected_nowcast_cases' AND round(_width, 2) = 0.95) AS pp_nowcast_upper,
        max(value) FILTER (WHERE _variable = 'processed_obs_data') AS data_value
    FROM summaries s JOIN rel r ON s.job_id = r.job_id AND s.task_id = r.task_id
    WHERE s._variable IN ('Rt', 'expected_obs_cases', 'expected_nowcast_cases', 'processed_obs_data')
    GROUP BY ALL
),
wide AS (
    SELECT '2025-01-29' AS release_name, g.job_id, g.task_id, r.geo_value, r.disease, r.model,
        g.reference_date, CAST(r.instant AS DATE) AS run_date,
        max(CASE WHEN g.data_value IS NOT NULL THEN g.reference_date END) OVER (PARTITION BY g.job_id, g.task_id) AS final_datapoint,
        g.rt_median, g.rt_lower, g.rt_upper,
        g.expected_obs_cases_median, g.expected_obs_cases_lower, g.expected_obs_cases_upper,
        g.pp_nowcast_median, g.pp_nowcast_lower, g.pp_nowcast_upper, g.data_value
    FROM grouped g JOIN rel r ON g.job_id = r.job_id AND g.task_id = r.task_id
),
fpt AS (
    SELECT w.*, p.p_growing,
        CASE
            WHEN p.p_growing > 0.9 AND p.p_growing <= 1.0 THEN 'Growing'
            WHEN p.p_growing > 0.75 AND p.p_growing <= 0.9 THEN 'Likely Growing'
            WHEN p.p_growing > 0.25 AND p.p_growing <= 0.75 THEN 'Not Changing'
            WHEN p.p_growing > 0.10 AND p.p_growing <= 0.25 THEN 'Likely Declining'
            WHEN p.p_growing >= 0.0 AND p.p_growing <= 0.10 THEN 'Declining'
        END AS category
    FROM wide w LEFT JOIN (
        SELECT s.job_id, s.task_id, s.reference_date,
            CAST(SUM(CASE WHEN s.value > 1 OR isnan(s.value) THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS p_growing
        FROM samples s JOIN wide w2
          ON s.job_id = w2.job_id AND s.task_id = w2.task_id AND s.reference_date = w2.final_datapoint
         AND w2.reference_date = w2.final_datapoint
        WHERE s._variable = 'Rt'
        GROUP BY ALL
    ) p ON p.job_id = w.job_id AND p.task_id = w.task_id AND p.reference_date = w.reference_date
),
excl AS (SELECT * FROM exclusions WHERE release_date = DATE '2025-01-31'),
released AS (
    SELECT f.* FROM fpt f
    WHERE NOT EXISTS (
        SELECT 1 FROM excl e
        WHERE e.geo_value = f.geo_value AND e.disease = f.disease
          AND (e.reference_date IS NULL OR e.reference_date = f.reference_date))
)
SELECT e.exclusion_id, e.geo_value, e.disease, e.reference_date,
    count(f.reference_date) AS matched_rows
FROM excl e LEFT JOIN fpt f
  ON e.geo_value = f.geo_value AND e.disease = f.disease
 AND (e.reference_date IS NULL OR e.reference_date = f.reference_date)
GROUP BY ALL
