-- Share of last-week nowcast intervals holding the final count, per disease and width.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(run_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})') THEN
            try_cast(substr(run_at, 1, 10) || ' ' || substr(run_at, 12, 8) AS TIMESTAMP)
            - to_minutes(CASE WHEN run_at LIKE '%Z' THEN 0
                ELSE (CASE WHEN substr(run_at, 20, 1) = '-' THEN -1 ELSE 1 END)
                     * (try_cast(substr(run_at, 21, 2) AS INTEGER) * 60 + try_cast(right(run_at, 2) AS INTEGER)) END)
        END AS instant
    FROM run_metadata
),
winners AS (
    SELECT * FROM parsed
    WHERE instant BETWEEN TIMESTAMP '2024-09-01 00:00:00' AND TIMESTAMP '2025-07-01 00:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY disease, geo_value, production_date
        ORDER BY instant DESC, job_id DESC, task_id DESC) = 1
),
fmt AS (
    SELECT report_date, reference_date, geo_value,
        CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease, value
    FROM observations
    WHERE metric = 'count_ed_visits'
      AND (CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END) IN ('COVID-19', 'Influenza')
),
final AS (
    SELECT geo_value, disease, reference_date, arg_max(count, report_date) AS final_count
    FROM (SELECT geo_value, disease, reference_date, report_date, CAST(coalesce(sum(value), 0) AS BIGINT) AS count
          FROM fmt GROUP BY ALL)
    GROUP BY ALL
),
pairs AS (
    SELECT w.production_date, s.disease, s.reference_date, round(s._width, 2) AS w, s.value, s._lower, s._upper, f.final_count
    FROM summaries s
    JOIN winners w ON s.job_id = w.job_id AND s.task_id = w.task_id
    JOIN final f ON f.geo_value = s.geo_value AND f.disease = s.disease AND f.reference_date = s.reference_date
    WHERE s._variable = 'expected_nowcast_cases'
)
SELECT disease, w AS _width, count(*) AS pairs,
    count(*) FILTER (WHERE _lower <= final_count AND final_count <= _upper) AS covered,
    CAST(count(*) FILTER (WHERE _lower <= final_count AND final_count <= _upper) AS DOUBLE) / count(*) AS coverage
FROM pairs
WHERE reference_date BETWEEN production_date - 7 AND production_date - 1 AND w IN (0.5, 0.95)
GROUP BY ALL
