SELECT
    zip_code,
    count(*) AS total_loans,
    sum(loan_amnt) AS total_amount,
    avg(loan_amnt) AS avg_amount,
    avg(int_rate) AS avg_int_rate,
    avg(fico) AS avg_fico,
    avg(annual_inc) AS avg_income,
    avg(median_income_2024) AS avg_census_income,
    avg(income_growth_23_24) AS avg_income_growth
FROM ${_book}
WHERE zip_code IS NOT NULL
GROUP BY ALL
ORDER BY total_loans DESC, zip_code
LIMIT 500
