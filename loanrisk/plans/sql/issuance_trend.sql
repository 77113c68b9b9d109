WITH dated AS (
    SELECT *, strftime(issue_d, '%Y-%m') AS month, strftime(issue_d, '%Y') AS year
    FROM loans_master
)
SELECT
    grain,
    issue_period,
    count(*) AS loans_issued,
    sum(loan_amnt) AS total_amount,
    avg(loan_amnt) AS avg_amount,
    sum(funded_amnt) AS total_funded,
    avg(int_rate) AS avg_int_rate
FROM dated UNPIVOT (issue_period FOR grain IN (month, year))
GROUP BY ALL
