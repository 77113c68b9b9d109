WITH measured AS (
    SELECT *, fico AS fico_midpoint, if(annual_inc > 0, annual_inc, NULL) AS positive_income
    FROM ${_book}
)
SELECT
    grade,
    measure,
    count(*) AS loan_count,
    count(x) AS value_count,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75,
    quantile_cont(x, 0.95) AS p95,
    max(x) AS max_value,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_value
FROM measured UNPIVOT INCLUDE NULLS (x FOR measure IN (
    int_rate, dti, annual_inc, positive_income, fico_range_low, fico_range_high, fico_midpoint
))
GROUP BY ALL
