-- Daily counts of snapshot 2025-01-29 from 56 days before it.
WITH fmt AS (
    SELECT report_date, reference_date, geo_value,
        CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease, value
    FROM observations
    WHERE metric = 'count_ed_visits'
      AND (CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END) IN ('COVID-19', 'Influenza')
)
SELECT reference_date, geo_value, disease, CAST(coalesce(sum(value), 0) AS BIGINT) AS raw_obs_data
FROM fmt
WHERE report_date = DATE '2025-01-29' AND reference_date >= DATE '2025-01-29' - 56
GROUP BY ALL
