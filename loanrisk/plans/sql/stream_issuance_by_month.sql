SELECT
    issue_d AS issue_month,
    count(*) AS loans_issued,
    sum(loan_amnt) AS total_amount,
    avg(loan_amnt) AS avg_amount,
    sum(funded_amnt) AS total_funded,
    avg(int_rate) AS avg_int_rate
FROM (SELECT DISTINCT id, issue_d, loan_amnt, funded_amnt, int_rate FROM ${parse_tape_fields})
WHERE issue_d IS NOT NULL
GROUP BY ALL
