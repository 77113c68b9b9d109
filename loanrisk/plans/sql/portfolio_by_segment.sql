SELECT
    dimension,
    segment,
    count(*) AS total_loans,
    100 * total_loans / (SELECT count(*) FROM loans_master) AS pct_of_portfolio,
    sum(loan_amnt) AS total_loan_amount,
    avg(loan_amnt) AS avg_loan_amount,
    avg(funded_amnt) AS avg_funded_amount,
    avg(int_rate) AS avg_int_rate,
    avg(fico) AS avg_fico,
    avg(annual_inc) AS avg_annual_income,
    avg(dti) AS avg_dti
FROM ${_book}
UNPIVOT INCLUDE NULLS (segment FOR dimension IN (term, home_ownership, loan_status))
GROUP BY dimension, segment
