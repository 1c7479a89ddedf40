-- Every snapshot's counts paired with those of the snapshot a week before, plus national totals.
WITH fmt AS (
    SELECT report_date, reference_date, geo_value, value,
        CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease
    FROM observations
    WHERE metric = 'count_ed_visits' AND disease IN ('COVID-19', 'COVID-19/Omicron', 'Influenza')
),
counts AS (
    SELECT report_date, reference_date, geo_value, disease, CAST(coalesce(sum(value), 0) AS BIGINT) AS count FROM fmt GROUP BY ALL
),
paired AS (
    SELECT c.report_date, c.reference_date, c.geo_value, c.disease, c.count AS raw_obs_data, p.count AS raw_obs_data_prev_wk
    FROM counts c LEFT JOIN counts p
      ON p.report_date = c.report_date - 7 AND p.reference_date = c.reference_date AND p.geo_value = c.geo_value AND p.disease = c.disease
    WHERE c.reference_date >= c.report_date - 56 AND c.report_date - 7 IN (SELECT report_date FROM observations)
)
SELECT * FROM paired
UNION ALL
SELECT report_date, reference_date, 'US', disease, CAST(sum(raw_obs_data) AS BIGINT), CAST(coalesce(sum(raw_obs_data_prev_wk), 0) AS BIGINT)
FROM paired WHERE geo_value <> 'US' GROUP BY report_date, reference_date, disease
