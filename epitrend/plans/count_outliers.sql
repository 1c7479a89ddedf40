-- Counts at least 4 spreads from the median of the same age and weekday in the eight weeks before.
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
compared AS (
    SELECT c.report_date, c.geo_value, c.disease, c.reference_date, c.count, CAST(count(*) AS INTEGER) AS compared,
        median(CAST(e.count AS DOUBLE)) AS expected, list(CAST(e.count AS DOUBLE)) AS earlier
    FROM counts c JOIN counts e
      ON e.geo_value = c.geo_value AND e.disease = c.disease
     AND c.report_date - e.report_date = c.reference_date - e.reference_date
     AND c.report_date - e.report_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL HAVING count(*) >= 4
),
rated AS (
    SELECT * EXCLUDE earlier, greatest(1.4826 * list_median(list_transform(earlier, lambda x: abs(x - expected))),
                                       sqrt(greatest(expected, 0)), 1.0) AS spread
    FROM compared
)
SELECT *, (count - expected) / spread AS score FROM rated WHERE abs((count - expected) / spread) >= 4
