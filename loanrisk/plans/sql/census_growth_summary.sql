WITH growth AS (
    SELECT measure, x
    FROM ${prepare_census_features}
    UNPIVOT (x FOR measure IN (income_growth_22_23, income_growth_23_24))
)
SELECT
    measure,
    count(x) AS area_count,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_value,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM (SELECT unnest(['income_growth_22_23', 'income_growth_23_24']) AS measure)
LEFT JOIN growth USING (measure)
GROUP BY measure
