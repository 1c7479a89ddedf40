-- Winners' UTC run dates per production week against the run date the current index records.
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
latest AS (
    SELECT DISTINCT ON (release_date) release_date, run_date
    FROM index_versions
    WHERE (created_at, version) = (SELECT max((created_at, version)) FROM index_versions)
),
weeks AS (
    SELECT production_date, count(*) AS winners,
        min(CAST(instant AS DATE)) AS first_run_date, max(CAST(instant AS DATE)) AS last_run_date,
        count(DISTINCT CAST(instant AS DATE)) AS run_dates,
        production_date + CAST((5 - isodow(production_date) + 7) % 7 AS INTEGER) AS release_date
    FROM winners GROUP BY production_date
)
SELECT w.production_date, w.release_date, w.winners, w.first_run_date, w.last_run_date, w.run_dates,
    l.run_date AS recorded_run_date, coalesce(l.run_date = w.first_run_date, false) AS agrees
FROM weeks w LEFT JOIN latest l ON l.release_date = w.release_date
