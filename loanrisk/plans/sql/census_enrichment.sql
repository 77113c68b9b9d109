SELECT
    zip_code,
    count(*) AS loan_count,
    avg(median_income_2024) AS avg_median_income,
    avg(housing_cost_2024) AS avg_housing_cost,
    avg(income_growth_22_23) AS avg_growth_22_23,
    avg(income_growth_23_24) AS avg_growth_23_24,
    avg(int_rate) AS avg_int_rate,
    avg(fico) AS avg_fico
FROM ${_book}
WHERE zip_code IS NOT NULL AND median_income_2024 > 0
GROUP BY ALL
HAVING loan_count >= 100
