-- Counts of snapshot 2025-01-29 grown week by week as earlier counts of their age did.
WITH fmt AS (
    SELECT report_date, reference_date, geo_value, facility_id, value,
        CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease
    FROM observations
    WHERE metric = 'count_ed_visits' AND geo_value <> 'US' AND reference_date >= report_date - 56
      AND disease IN ('COVID-19', 'COVID-19/Omicron', 'Influenza')
),
counts AS (
    SELECT report_date, reference_date, geo_value, disease, CAST(coalesce(sum(value), 0) AS BIGINT) AS count
    FROM fmt GROUP BY ALL
),
known AS (SELECT *, report_date - reference_date AS lag FROM counts
          WHERE report_date <= DATE '2025-01-29' AND reference_date <= report_date),
growth AS (
    SELECT a.disease, a.lag, CASE WHEN sum(a.count) = 0 THEN 1.0 ELSE CAST(sum(b.count) AS DOUBLE) / sum(a.count) END AS g
    FROM known a JOIN known b
      ON b.report_date = a.report_date + 7 AND a.reference_date = b.reference_date AND a.geo_value = b.geo_value AND a.disease = b.disease
    WHERE a.lag BETWEEN 0 AND 49 GROUP BY ALL
),
adjusted AS (
    SELECT k.geo_value, k.disease, k.reference_date, CAST(k.lag AS INTEGER) AS lag, k.count AS reported, coalesce(product(g.g), 1.0) AS factor
    FROM known k LEFT JOIN growth g ON g.disease = k.disease AND g.lag >= k.lag AND (g.lag - k.lag) % 7 = 0
    WHERE k.report_date = DATE '2025-01-29' GROUP BY ALL
)
SELECT *, reported * factor AS estimate FROM adjusted
UNION ALL
SELECT 'US', disease, reference_date, lag, CAST(sum(reported) AS BIGINT), NULL, sum(reported * factor)
FROM adjusted GROUP BY disease, reference_date, lag
