WITH rated AS (SELECT *, round(pd4 * lgd4, 4)::DOUBLE AS rate FROM ${_quoted_grades})
SELECT
    grade,
    mature AS loan_count,
    (100 * pd4)::DOUBLE AS pd_pct,
    (100 * lgd4)::DOUBLE AS lgd_pct,
    mean_mature_exposure AS avg_ead,
    mature_exposure AS total_exposure,
    rate * mean_mature_exposure AS el_per_loan,
    rate * mature_exposure AS total_el,
    100 * rate AS portfolio_loss_rate_pct,
    avg_recovery_rate,
    median_lgd,
    p25_lgd,
    p75_lgd
FROM rated
JOIN ${lgd_by_grade} USING (grade)
