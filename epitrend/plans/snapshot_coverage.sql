-- Size, facilities, jurisdictions, diseases, date span and total count of each snapshot.
WITH per AS (
    SELECT report_date, count(*) AS rows,
        count(DISTINCT facility_id) AS facilities,
        count(DISTINCT geo_value) AS jurisdictions,
        count(DISTINCT disease) AS diseases,
        min(reference_date) AS first_date, max(reference_date) AS last_date,
        CAST(coalesce(sum(value) FILTER (WHERE metric = 'count_ed_visits'), 0) AS BIGINT) AS total_value
    FROM observations GROUP BY report_date
)
SELECT *, CAST(report_date - lag(report_date) OVER (ORDER BY report_date) AS INTEGER) AS prev_gap_days
FROM per
