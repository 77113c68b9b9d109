WITH prefixes AS (
    SELECT
        count(*) AS loans,
        100 * avg(is_bad::INT) AS bad_pct,
        avg(median_income_2024) AS income,
        round(avg(income_growth_23_24)::DECIMAL(38, 13), 4) AS growth
    FROM ${_book}
    WHERE is_mature AND zip_code IS NOT NULL
    GROUP BY zip_code
)
SELECT
    CASE
        WHEN growth < -0.05 THEN 'Strong Decline (< -5%)'
        WHEN growth < -0.02 THEN 'Moderate Decline (-5% to -2%)'
        WHEN growth < 0 THEN 'Slight Decline (-2% to 0%)'
        WHEN growth < 0.02 THEN 'Slight Growth (0% to 2%)'
        WHEN growth < 0.05 THEN 'Moderate Growth (2% to 5%)'
        ELSE 'Strong Growth (> 5%)'
    END AS income_growth_bucket,
    count(*) AS num_zip_regions,
    sum(loans)::BIGINT AS total_loans,
    avg(bad_pct) AS avg_default_rate_pct,
    avg(income) AS avg_median_income
FROM prefixes
WHERE loans >= 500 AND growth IS NOT NULL
GROUP BY ALL
