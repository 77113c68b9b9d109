WITH pairs AS (
    SELECT grade, verification_status, count(*) AS loan_count FROM loans_master GROUP BY ALL
)
SELECT *, 100 * loan_count / sum(loan_count) OVER (PARTITION BY grade) AS pct_within_grade
FROM pairs
