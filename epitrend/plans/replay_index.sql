-- Index rebuilt by replaying every production week in order, against the saved one.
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
    WHERE instant IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY disease, geo_value, production_date
        ORDER BY instant DESC, job_id DESC, task_id DESC) = 1
),
latest AS (
    SELECT DISTINCT ON (release_date) version, release_date, run_date
    FROM index_versions
    WHERE (created_at, version) = (SELECT max((created_at, version)) FROM index_versions)
),
weeks AS (
    SELECT production_date, min(CAST(instant AS DATE)) AS run_date,
        production_date + CAST((5 - isodow(production_date) + 7) % 7 AS INTEGER) AS release_date
    FROM winners GROUP BY production_date
),
replayed AS (
    SELECT release_date, arg_max(run_date, production_date) AS replayed_run_date FROM weeks GROUP BY release_date
)
SELECT coalesce(r.release_date, l.release_date) AS release_date, r.replayed_run_date, l.run_date AS saved_run_date,
    coalesce(r.replayed_run_date = l.run_date, false) AS matches
FROM replayed r FULL JOIN latest l ON r.release_date = l.release_date
