SELECT
    grade,
    count(*) AS n_loans,
    count(*) FILTER (is_mature) AS mature_loans,
    count(*) FILTER (is_bad) AS defaulted_loans,
    coalesce(avg(is_bad::INT) FILTER (is_mature AND grade IS NOT NULL), 0.20) AS pd,
    coalesce(avg(1 - recovered) FILTER (grade IS NOT NULL), 0.46) AS lgd,
    coalesce(sum(funded_amnt), 0) AS total_ead,
    pd * lgd * total_ead AS total_el
FROM ${_book}
GROUP BY grade
