-- Per snapshot: kept rows, reasons for dropped rows, nulls, future dates, repeats.
WITH r AS (
    SELECT *,
        metric = 'count_ed_visits' AS metric_ok,
        (CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END) IN ('COVID-19', 'Influenza') AS disease_ok,
        reference_date >= report_date - 56 AS window_ok
    FROM observations
),
d AS (SELECT report_date, count(*) AS n FROM (SELECT DISTINCT * FROM observations) GROUP BY report_date)
SELECT r.report_date,
    count(*) AS rows,
    count(*) FILTER (WHERE NOT metric_ok) AS wrong_metric,
    count(*) FILTER (WHERE metric_ok AND NOT disease_ok) AS unknown_disease,
    count(*) FILTER (WHERE metric_ok AND disease_ok AND NOT window_ok) AS before_cutoff,
    count(*) FILTER (WHERE metric_ok AND disease_ok AND window_ok) AS kept,
    count(*) FILTER (WHERE metric_ok AND disease_ok AND window_ok AND value IS NULL) AS null_values,
    count(*) FILTER (WHERE metric_ok AND disease_ok AND window_ok AND reference_date > r.report_date) AS future_dates,
    count(*) - any_value(d.n) AS repeated
FROM r JOIN d USING (report_date)
GROUP BY r.report_date
