SELECT
    grade,
    count(*) AS total_loans,
    count(*) FILTER (delinq_2yrs > 0) AS loans_with_delinq,
    100 * loans_with_delinq / total_loans AS delinq_rate_pct,
    avg(delinq_2yrs) AS avg_delinq_count,
    avg(inq_last_6mths) AS avg_inquiries,
    quantile_cont(inq_last_6mths, 0.75) AS p75_inquiries,
    count(*) FILTER (inq_last_6mths >= 3) AS high_inquiry_count,
    100 * high_inquiry_count / total_loans AS high_inquiry_pct
FROM loans_master
GROUP BY grade
