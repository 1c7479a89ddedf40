-- Reported medians of the winners against the nearest-rank medians of their draws.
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
used AS (
    SELECT s.job_id, s.task_id, s._variable, s.reference_date, s.value AS v
    FROM samples s JOIN winners w ON s.job_id = w.job_id AND s.task_id = w.task_id
    WHERE s._variable IN ('Rt', 'expected_obs_cases') AND s.value IS NOT NULL AND NOT isnan(s.value)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_id, task_id, _variable, reference_date ORDER BY v) AS r,
        count(*) OVER (PARTITION BY job_id, task_id, _variable, reference_date) AS n
    FROM used
),
med AS (
    SELECT job_id, task_id, _variable, reference_date, max(v) FILTER (WHERE r = greatest(1, ceil(n / 2))) AS draw_median
    FROM ranked GROUP BY ALL
),
rep AS (
    SELECT s.job_id, s.task_id, s._variable, s.reference_date, max(s.value) AS summary_median
    FROM summaries s JOIN winners w ON s.job_id = w.job_id AND s.task_id = w.task_id
    WHERE s._variable IN ('Rt', 'expected_obs_cases') AND round(s._width, 2) = 0.5
    GROUP BY ALL
)
SELECT job_id, task_id, _variable, reference_date, summary_median, draw_median,
    CASE WHEN summary_median <> 0 THEN (draw_median - summary_median) / abs(summary_median) END AS rel_diff
FROM rep JOIN med USING (job_id, task_id, _variable, reference_date)
