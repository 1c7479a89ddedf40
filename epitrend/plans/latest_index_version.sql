-- Rows of the newest saved index version.
WITH latest AS (
    SELECT DISTINCT ON (release_date) version, release_date, run_date
    FROM index_versions
    WHERE (created_at, version) = (SELECT max((created_at, version)) FROM index_versions)
)
SELECT version, release_date, run_date FROM latest
