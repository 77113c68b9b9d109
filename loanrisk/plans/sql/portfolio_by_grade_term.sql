SELECT
    grade,
    term,
    count(*) AS total_loans,
    sum(loan_amnt) AS total_loan_amount,
    avg(loan_amnt) AS avg_loan_amount,
    avg(int_rate) AS avg_int_rate
FROM loans_master
GROUP BY ALL
