-- Current index with the default batch of updates applied.
WITH latest AS (
    SELECT DISTINCT ON (release_date) version, release_date, run_date
    FROM index_versions
    WHERE (created_at, version) = (SELECT max((created_at, version)) FROM index_versions)
),
updates(release_date, run_date) AS (
    VALUES (DATE '2025-01-31', DATE '2025-01-30'), (DATE '2025-04-04', DATE '2025-04-02'), (DATE '2025-03-28', NULL::DATE)
)
SELECT coalesce(u.release_date, l.release_date) AS release_date, coalesce(u.run_date, l.run_date) AS run_date
FROM latest l FULL JOIN updates u ON l.release_date = u.release_date
