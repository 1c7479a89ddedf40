-- Report and UTC run dates of the winners of production week 2025-01-29.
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
SELECT count(*) AS n_runs,
    count(DISTINCT report_date) AS n_report_dates,
    min(report_date) AS min_report_date, max(report_date) AS max_report_date,
    count(DISTINCT CAST(instant AS DATE)) AS n_run_dates,
    min(CAST(instant AS DATE)) AS min_run_date, max(CAST(instant AS DATE)) AS max_run_date,
    count(DISTINCT report_date) = 1 AS report_ok,
    count(DISTINCT CAST(instant AS DATE)) = 1 AS run_ok
FROM winners WHERE production_date = DATE '2025-01-29'
