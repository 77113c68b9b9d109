SELECT
    emp_length,
    count(*) AS loan_count,
    avg(funded_amnt) AS avg_funded,
    avg(int_rate) AS avg_int_rate
FROM loans_master
WHERE emp_length IS NOT NULL
GROUP BY ALL
