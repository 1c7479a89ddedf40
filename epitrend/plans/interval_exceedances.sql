-- Observed counts outside the 95% interval of expected observations, 2025-01-29.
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
wide AS (
    SELECT s.time, s.reference_date, s.geo_value, s.disease, round(s._width, 2) AS _width,
        max(value) FILTER (WHERE _variable = 'processed_obs_data') AS processed_obs_data,
        max(value) FILTER (WHERE _variable = 'expected_obs_cases') AS expected_obs_cases,
        max(value) FILTER (WHERE _variable = 'expected_nowcast_cases') AS expected_nowcast_cases,
        max(_lower) FILTER (WHERE _variable = 'expected_obs_cases') AS _lower_expected_obs_cases,
        max(_upper) FILTER (WHERE _variable = 'expected_obs_cases') AS _upper_expected_obs_cases,
        max(_lower) FILTER (WHERE _variable = 'expected_nowcast_cases') AS _lower_expected_nowcast_cases,
        max(_upper) FILTER (WHERE _variable = 'expected_nowcast_cases') AS _upper_expected_nowcast_cases
    FROM summaries s JOIN winners w ON s.job_id = w.job_id AND s.task_id = w.task_id
    WHERE w.production_date = DATE '2025-01-29'
      AND s._variable IN ('processed_obs_data', 'expected_obs_cases', 'expected_nowcast_cases')
    GROUP BY ALL
),
fmt AS (
    SELECT report_date, reference_date, geo_value,
        CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease, value
    FROM observations
    WHERE metric = 'count_ed_visits'
      AND (CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END) IN ('COVID-19', 'Influenza')
),
cur AS (
    SELECT reference_date, geo_value, disease, CAST(coalesce(sum(value), 0) AS BIGINT) AS raw_obs_data
    FROM fmt WHERE report_date = DATE '2025-01-29' AND reference_date >= DATE '2025-01-29' - 56
    GROUP BY ALL
),
prev AS (
    SELECT reference_date, geo_value, disease, CAST(coalesce(sum(value), 0) AS BIGINT) AS raw_obs_data_prev_wk
    FROM fmt WHERE report_date = DATE '2025-01-22' AND reference_date >= DATE '2025-01-29' - 56
    GROUP BY ALL
),
paired AS (
    SELECT c.reference_date, c.geo_value, c.disease, c.raw_obs_data, p.raw_obs_data_prev_wk
    FROM cur c LEFT JOIN prev p USING (reference_date, geo_value, disease)
),
comparison AS (
    SELECT * FROM paired
    UNION ALL
    SELECT reference_date, 'US', disease,
        CAST(coalesce(sum(raw_obs_data), 0) AS BIGINT), CAST(coalesce(sum(raw_obs_data_prev_wk), 0) AS BIGINT)
    FROM paired WHERE geo_value <> 'US' GROUP BY reference_date, disease
)
SELECT c.reference_date, c.geo_value, c.disease, w.time, c.raw_obs_data,
    w._lower_expected_obs_cases AS lower, w._upper_expected_obs_cases AS upper,
    CASE WHEN c.raw_obs_data < w._lower_expected_obs_cases THEN 'below' ELSE 'above' END AS side
FROM comparison c JOIN wide w USING (reference_date, geo_value, disease)
WHERE w._width = 0.95
  AND (c.raw_obs_data < w._lower_expected_obs_cases OR c.raw_obs_data > w._upper_expected_obs_cases)
