-- First and current run date, changes and versions of each release week.
WITH latest AS (
    SELECT DISTINCT ON (release_date) version, release_date, run_date
    FROM index_versions
    WHERE (created_at, version) = (SELECT max((created_at, version)) FROM index_versions)
),
rows AS (
    SELECT DISTINCT ON (release_date, version) * FROM index_versions
),
ordered AS (
    SELECT *, row_number() OVER w AS pos, lag(run_date) OVER w AS prev
    FROM rows WINDOW w AS (PARTITION BY release_date ORDER BY created_at, version)
)
SELECT o.release_date,
    max(o.version) FILTER (WHERE pos = 1) AS first_version,
    max(o.run_date) FILTER (WHERE pos = 1) AS first_run_date,
    any_value(l.run_date) AS current_run_date,
    CAST(count(*) FILTER (WHERE pos > 1 AND o.run_date IS DISTINCT FROM prev) AS INTEGER) AS changes,
    CAST(count(*) AS INTEGER) AS versions
FROM ordered o LEFT JOIN latest l ON l.release_date = o.release_date
GROUP BY o.release_date
