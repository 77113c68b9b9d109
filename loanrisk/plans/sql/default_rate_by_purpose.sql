SELECT
    purpose,
    row_number() OVER (ORDER BY avg(is_bad::INT) DESC, purpose NULLS LAST)::INT AS risk_rank,
    count(*) AS total_loans,
    count(*) FILTER (is_bad) AS defaulted,
    100 * defaulted / total_loans AS default_rate_pct,
    avg(int_rate) AS avg_int_rate,
    avg(loan_amnt) AS avg_loan_amount,
    avg(dti) AS avg_dti
FROM ${_book}
WHERE is_mature
GROUP BY purpose
HAVING total_loans >= 1000
QUALIFY risk_rank <= 15
