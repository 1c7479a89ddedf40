-- Per task and variable: rows, repeats, dates, draws, null and NaN values.
WITH d AS (
    SELECT job_id, task_id, _variable, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM samples) GROUP BY ALL
),
per AS (
    SELECT job_id, task_id, _variable, count(*) AS rows,
        count(DISTINCT reference_date) AS dates, count(DISTINCT _draw) AS draws,
        count(*) FILTER (WHERE value IS NULL) AS null_values,
        count(*) FILTER (WHERE isnan(value)) AS nan_values,
        min(reference_date) AS first_date, max(reference_date) AS last_date
    FROM samples GROUP BY ALL
)
SELECT p.job_id, p.task_id, p._variable, p.rows, d.distinct_rows, p.rows - d.distinct_rows AS repeated,
    p.dates, p.draws, p.null_values, p.nan_values, p.first_date, p.last_date,
    d.distinct_rows = p.dates * p.draws AND p.null_values = 0 AND p.nan_values = 0 AS complete
FROM per p JOIN d USING (job_id, task_id, _variable)
