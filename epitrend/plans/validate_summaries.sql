-- Per task: repeated cells, missing variables, odd widths and where data ends.
WITH cells AS (
    SELECT job_id, task_id, count(*) AS n FROM (
        SELECT job_id, task_id, _variable, time, reference_date, round(_width, 2) AS w FROM summaries
    ) GROUP BY job_id, task_id, _variable, time, reference_date, w
),
per_cells AS (SELECT job_id, task_id, sum(n) - count(*) AS repeated_cells FROM cells GROUP BY ALL)
SELECT s.job_id, s.task_id, count(*) AS rows,
    CAST(any_value(p.repeated_cells) AS BIGINT) AS repeated_cells,
    CAST(4 - count(DISTINCT _variable) FILTER (WHERE _variable IN ('Rt', 'expected_obs_cases', 'expected_nowcast_cases', 'processed_obs_data')) AS INTEGER) AS missing_variables,
    count(*) FILTER (WHERE _width IS NOT NULL AND _width <> round(_width, 2)) AS odd_widths,
    max(reference_date) FILTER (WHERE _variable = 'processed_obs_data' AND value IS NOT NULL) AS last_observed,
    max(reference_date) AS last_date
FROM summaries s JOIN per_cells p USING (job_id, task_id)
GROUP BY s.job_id, s.task_id
