SELECT
    grade,
    100 * round((bad / mature)::DECIMAL(28, 13), 6)::DOUBLE AS pd_pct,
    100 * lgd4::DOUBLE AS lgd_pct,
    pd_pct * lgd_pct / 100 AS el_rate_pct
FROM ${_quoted_grades}
