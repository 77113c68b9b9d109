SELECT
    grouping(grade) = 1 AS is_total,
    grade,
    count(*) AS n_loans,
    coalesce(sum(ead), 0) AS total_ead,
    avg(model_pd) AS avg_pd,
    avg(model_lgd) AS avg_lgd,
    coalesce(sum(grade_pd * grade_lgd * ead), 0) AS total_el_historical,
    coalesce(sum(model_pd * model_lgd * ead), 0) AS total_el_model,
    total_el_historical / nullif(total_ead, 0) AS el_rate_historical,
    total_el_model / nullif(total_ead, 0) AS el_rate_model,
    abs(total_el_model - total_el_historical) AS el_diff,
    abs(el_rate_model - el_rate_historical) AS rate_diff,
    if(is_total, NULL, 100 * rate_diff / nullif(el_rate_historical, 0)) AS rate_diff_pct
FROM ${_scored_book}
WHERE grade IS NOT NULL
GROUP BY ROLLUP (grade)
