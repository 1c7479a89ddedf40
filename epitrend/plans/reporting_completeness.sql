-- Share of the latest snapshot's count already reported at each lag.
WITH fmt AS (
    SELECT report_date, reference_date, geo_value,
        CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease, value
    FROM observations
    WHERE metric = 'count_ed_visits'
      AND (CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END) IN ('COVID-19', 'Influenza')
),
counts AS (
    SELECT report_date, reference_date, geo_value, disease, CAST(coalesce(sum(value), 0) AS BIGINT) AS count
    FROM fmt WHERE geo_value <> 'US' GROUP BY ALL
),
latest AS (SELECT max(report_date) AS l FROM observations),
pairs AS (
    SELECT s.disease, CAST(s.report_date - s.reference_date AS INTEGER) AS lag, s.count, f.count AS final_count
    FROM counts s
    JOIN counts f USING (reference_date, geo_value, disease)
    WHERE f.report_date = (SELECT l FROM latest) AND s.report_date < (SELECT l FROM latest)
      AND s.report_date - s.reference_date BETWEEN 1 AND 56
)
SELECT disease, lag, count(*) AS pairs,
    CAST(sum(count) AS BIGINT) AS reported, CAST(sum(final_count) AS BIGINT) AS final,
    CASE WHEN sum(final_count) <> 0 THEN CAST(sum(count) AS DOUBLE) / CAST(sum(final_count) AS DOUBLE) END AS completeness
FROM pairs GROUP BY disease, lag
