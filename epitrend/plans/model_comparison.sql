-- Weighted interval scores of any two model versions on the days that both nowcast.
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
ran AS (SELECT DISTINCT job_id, task_id, disease, geo_value, production_date, model FROM parsed WHERE instant IS NOT NULL AND model IS NOT NULL),
fmt AS (
    SELECT report_date, reference_date, geo_value, value,
        CASE WHEN disease = 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease
    FROM observations
    WHERE metric = 'count_ed_visits' AND disease IN ('COVID-19', 'COVID-19/Omicron', 'Influenza')
),
final AS (
    SELECT geo_value, disease, reference_date, arg_max(count, report_date) AS y
    FROM (SELECT geo_value, disease, reference_date, report_date, CAST(coalesce(sum(value), 0) AS BIGINT) AS count FROM fmt GROUP BY ALL)
    GROUP BY ALL
),
cells AS (
    SELECT job_id, task_id, reference_date, round(_width, 2) AS w, any_value(value) AS m, any_value(_lower) AS l, any_value(_upper) AS u
    FROM (SELECT DISTINCT * FROM summaries WHERE _variable = 'expected_nowcast_cases' AND round(_width, 2) IN (0.5, 0.95))
    GROUP BY ALL
    HAVING count(*) = 1 AND bool_and(value IS NOT NULL AND _lower IS NOT NULL AND _upper IS NOT NULL
                                     AND NOT isnan(value) AND NOT isnan(_lower) AND NOT isnan(_upper))
),
runs AS (
    SELECT r.disease, r.geo_value, r.production_date, c.reference_date, r.model, r.job_id, r.task_id,
        sum(CASE WHEN w = 0.5 THEN abs(y - m) / 2 ELSE 0 END + (1 - w) / 2 * (u - l) + greatest(l - y, 0) + greatest(y - u, 0)) / 2.5 AS score
    FROM ran r JOIN cells c USING (job_id, task_id)
    JOIN final f ON f.disease = r.disease AND f.geo_value = r.geo_value AND f.reference_date = c.reference_date
    WHERE c.reference_date BETWEEN r.production_date - 7 AND r.production_date - 1
    GROUP BY ALL HAVING count(*) = 2
),
points AS (SELECT disease, geo_value, production_date, reference_date, model, avg(score) AS score FROM runs GROUP BY ALL)
SELECT a.disease, a.model AS model_a, b.model AS model_b, count(*) AS points, avg(a.score) AS score_a, avg(b.score) AS score_b,
    avg(a.score) / nullif(avg(b.score), 0) AS ratio
FROM points a JOIN points b USING (disease, geo_value, production_date, reference_date) WHERE a.model < b.model GROUP BY ALL
