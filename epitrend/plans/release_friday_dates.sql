-- Production and report dates of the run metadata with their release Friday.
WITH dates AS (
    SELECT production_date AS date, 1 AS bit FROM run_metadata
    UNION ALL
    SELECT report_date, 2 FROM run_metadata
),
per_date AS (SELECT date, bit_or(bit) AS kinds FROM dates WHERE date IS NOT NULL GROUP BY date)
SELECT date,
    CASE kinds WHEN 3 THEN 'both' WHEN 1 THEN 'production' ELSE 'report' END AS kind,
    date + CAST((5 - isodow(date) + 7) % 7 AS INTEGER) AS release_friday,
    CAST((5 - isodow(date) + 7) % 7 AS INTEGER) AS weekday_offset
FROM per_date
