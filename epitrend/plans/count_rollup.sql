-- Totals of every snapshot by facility, jurisdiction and nation, with their share of the level above.
WITH fmt AS (
    SELECT report_date, reference_date, geo_value, facility_id, value,
        CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease
    FROM observations
    WHERE metric = 'count_ed_visits' AND geo_value <> 'US' AND reference_date >= report_date - 56
      AND disease IN ('COVID-19', 'COVID-19/Omicron', 'Influenza')
),
facility AS (
    SELECT report_date, disease, geo_value, facility_id, CAST(coalesce(sum(value), 0) AS BIGINT) AS count FROM fmt GROUP BY ALL
),
jurisdiction AS (
    SELECT report_date, disease, geo_value, CAST(sum(count) AS BIGINT) AS count, count(*) AS facilities FROM facility GROUP BY ALL
),
national AS (
    SELECT report_date, disease, CAST(sum(count) AS BIGINT) AS count, CAST(sum(facilities) AS BIGINT) AS facilities FROM jurisdiction GROUP BY ALL
)
SELECT f.report_date, f.disease, 'facility' AS level, f.geo_value, f.facility_id, f.count, 1 AS facilities,
    CAST(f.count AS DOUBLE) / nullif(j.count, 0) AS share
FROM facility f JOIN jurisdiction j USING (report_date, disease, geo_value)
UNION ALL
SELECT j.report_date, j.disease, 'jurisdiction', j.geo_value, NULL, j.count, j.facilities, CAST(j.count AS DOUBLE) / nullif(n.count, 0)
FROM jurisdiction j JOIN national n USING (report_date, disease)
UNION ALL
SELECT report_date, disease, 'national', 'US', NULL, count, facilities, NULL FROM national
