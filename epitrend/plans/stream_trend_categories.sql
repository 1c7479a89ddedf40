-- Final result of the streamed trend table: share of Rt draws above 1 per series and date.
-- NaN draws count as above, null draws as not above but stay in the count.
SELECT
    geo_value,
    disease,
    reference_date,
    CAST(SUM(CASE WHEN value > 1 OR isnan(value) THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS p_growing,
    CASE
        WHEN p_growing > 0.9 AND p_growing <= 1.0 THEN 'Growing'
        WHEN p_growing > 0.75 AND p_growing <= 0.9 THEN 'Likely Growing'
        WHEN p_growing > 0.25 AND p_growing <= 0.75 THEN 'Not Changing'
        WHEN p_growing > 0.10 AND p_growing <= 0.25 THEN 'Likely Declining'
        WHEN p_growing >= 0.0 AND p_growing <= 0.10 THEN 'Declining'
    END AS five_cat_p_growing
FROM samples
WHERE _variable = 'Rt'
GROUP BY geo_value, disease, reference_date
