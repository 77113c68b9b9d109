WITH staged AS (
    SELECT 'before' AS stage, grade, loan_status, loan_amnt FROM loans_master
    UNION ALL
    SELECT 'after', grade, loan_status, loan_amnt FROM ${_merged_book}
),
stacked AS (
    SELECT stage, unnest([1, 2]) AS statement_no, unnest([grade, loan_status]) AS segment, loan_amnt
    FROM staged
)
SELECT
    stage,
    statement_no,
    segment,
    count(*) AS total_loans,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY stage, statement_no) AS pct_of_portfolio,
    sum(loan_amnt) AS total_loan_amount,
    avg(loan_amnt) AS avg_loan_amount
FROM stacked
GROUP BY stage, statement_no, segment
