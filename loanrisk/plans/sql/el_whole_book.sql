SELECT
    grade,
    loans AS loan_count,
    exposure AS total_ead,
    mean_exposure AS avg_ead,
    pd4::DOUBLE AS pd,
    lgd4::DOUBLE AS lgd,
    pd * lgd AS el_rate,
    el_rate * mean_exposure AS el_per_loan,
    el_rate * exposure AS total_el,
    if(sum(exposure) OVER () > 0, total_el / sum(exposure) OVER (), 0) AS el_share,
    el_rate - pd AS el_rate_less_pd
FROM ${_quoted_grades}
