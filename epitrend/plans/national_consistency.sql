-- Ready-made national counts against the sum of the jurisdictions, snapshot 2025-01-29.
WITH fmt AS (
    SELECT report_date, reference_date, geo_value,
        CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease, value
    FROM observations
    WHERE metric = 'count_ed_visits'
      AND (CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END) IN ('COVID-19', 'Influenza')
),
counts AS (
    SELECT reference_date, geo_value, disease, CAST(coalesce(sum(value), 0) AS BIGINT) AS count
    FROM fmt WHERE report_date = DATE '2025-01-29' AND reference_date >= DATE '2025-01-29' - 56
    GROUP BY ALL
)
SELECT reference_date, disease,
    max(count) FILTER (WHERE geo_value = 'US') AS national,
    CAST(coalesce(sum(count) FILTER (WHERE geo_value <> 'US'), 0) AS BIGINT) AS states,
    max(count) FILTER (WHERE geo_value = 'US')
        - CAST(coalesce(sum(count) FILTER (WHERE geo_value <> 'US'), 0) AS BIGINT) AS difference
FROM counts GROUP BY reference_date, disease
