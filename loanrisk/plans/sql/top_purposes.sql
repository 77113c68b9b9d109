SELECT
    purpose,
    count(*) AS total_loans,
    sum(loan_amnt) AS total_loan_amount,
    sum(funded_amnt) AS total_funded,
    avg(loan_amnt) AS avg_loan_amount,
    avg(int_rate) AS avg_interest_rate,
    avg(fico) AS avg_fico,
    avg(annual_inc) AS avg_annual_income
FROM ${_book}
GROUP BY ALL
ORDER BY total_loans DESC, purpose NULLS LAST
LIMIT 15
