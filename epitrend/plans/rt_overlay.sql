-- Rt median and bands of each focus jurisdiction and the nation, 2025-01-29.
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
rows AS (
    SELECT s.* FROM summaries s JOIN winners w ON s.job_id = w.job_id AND s.task_id = w.task_id
    WHERE w.production_date = DATE '2025-01-29'
),
focus AS (SELECT DISTINCT geo_value AS focus_geo FROM rows),
rt AS (SELECT *, round(_width, 2) AS w FROM rows WHERE _variable = 'Rt' AND reference_date <= DATE '2025-01-29'),
both_rows AS (
    SELECT f.focus_geo, rt.* FROM focus f JOIN rt ON rt.geo_value = f.focus_geo OR (rt.geo_value = 'US' AND f.focus_geo <> 'US')
)
SELECT focus_geo, geo_value, disease, reference_date, geo_value || ' Median' AS label,
    value, CAST(NULL AS DOUBLE) AS _lower, CAST(NULL AS DOUBLE) AS _upper
FROM both_rows WHERE w = 0.5
UNION ALL
SELECT focus_geo, geo_value, disease, reference_date,
    geo_value || CASE WHEN w = 0.5 THEN ' 50% Width' ELSE ' 95% Width' END,
    NULL, _lower, _upper
FROM both_rows WHERE w IN (0.5, 0.95)
