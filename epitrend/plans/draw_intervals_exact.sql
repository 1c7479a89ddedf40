-- Nearest-rank quantiles of each task's usable draws per variable and date.
WITH used AS (
    SELECT job_id, task_id, _variable, reference_date,
        CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END AS v
    FROM samples
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_id, task_id, _variable, reference_date ORDER BY v ASC NULLS LAST) AS r,
        count(v) OVER (PARTITION BY job_id, task_id, _variable, reference_date) AS n
    FROM used
)
SELECT job_id, task_id, _variable, reference_date, max(n) AS n,
    max(v) FILTER (WHERE r = greatest(1, ceil(0.025 * n))) AS q025,
    max(v) FILTER (WHERE r = greatest(1, ceil(0.25 * n))) AS q25,
    max(v) FILTER (WHERE r = greatest(1, ceil(0.5 * n))) AS q50,
    max(v) FILTER (WHERE r = greatest(1, ceil(0.75 * n))) AS q75,
    max(v) FILTER (WHERE r = greatest(1, ceil(0.975 * n))) AS q975
FROM ranked GROUP BY ALL
