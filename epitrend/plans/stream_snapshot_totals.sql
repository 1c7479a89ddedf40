-- Daily counts per snapshot with the number of contributing rows.
WITH fmt AS (
    SELECT report_date, reference_date, geo_value,
        CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease, value
    FROM observations
    WHERE metric = 'count_ed_visits'
      AND (CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END) IN ('COVID-19', 'Influenza')
)
SELECT report_date, reference_date, geo_value, disease,
    CAST(coalesce(sum(value), 0) AS BIGINT) AS raw_obs_data, count(*) AS rows
FROM fmt WHERE reference_date >= report_date - 56
GROUP BY ALL
