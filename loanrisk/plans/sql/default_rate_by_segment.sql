WITH mature AS (SELECT *, year(issue_d)::TEXT AS issue_year FROM ${_book} WHERE is_mature)
SELECT
    dimension,
    segment,
    count(*) AS total_loans,
    count(*) FILTER (is_bad) AS defaulted,
    100 * defaulted / total_loans AS default_rate_pct,
    avg(loan_amnt) AS avg_loan_amount,
    avg(int_rate) AS avg_int_rate,
    avg(annual_inc) AS avg_annual_income,
    avg(dti) AS avg_dti
FROM mature UNPIVOT INCLUDE NULLS (
    segment FOR dimension IN (term, home_ownership, verification_status, issue_year)
)
GROUP BY dimension, segment
