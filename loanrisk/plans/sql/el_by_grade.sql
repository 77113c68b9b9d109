SELECT
    grade,
    mature AS loan_count,
    bad AS defaulted,
    mature_exposure AS total_exposure,
    (100 * pd4)::DOUBLE AS pd_pct,
    (100 * lgd4)::DOUBLE AS lgd_pct,
    (100 * recovery4)::DOUBLE AS recovery_pct,
    mean_mature_exposure AS avg_ead,
    pd4 * lgd4 * mean_mature_exposure AS expected_loss_per_loan,
    pd4 * lgd4 * mature_exposure AS total_expected_loss,
    (100 * pd4 * lgd4)::DOUBLE AS el_rate_pct
FROM ${_quoted_grades}
