-- Each day's count per snapshot with the previous snapshot's count of that day.
WITH fmt AS (
    SELECT report_date, reference_date, geo_value,
        CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease, value
    FROM observations
    WHERE metric = 'count_ed_visits'
      AND (CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END) IN ('COVID-19', 'Influenza')
),
counts AS (
    SELECT report_date, reference_date, geo_value, disease, CAST(coalesce(sum(value), 0) AS BIGINT) AS count
    FROM fmt WHERE reference_date >= report_date - 56 GROUP BY ALL
)
SELECT geo_value, disease, reference_date, report_date, count,
    lag(report_date) OVER w AS prev_report_date,
    lag(count) OVER w AS prev_count,
    count - lag(count) OVER w AS revision
FROM counts
WINDOW w AS (PARTITION BY geo_value, disease, reference_date ORDER BY report_date)
