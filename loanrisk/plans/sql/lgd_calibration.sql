SELECT
    grade,
    count(*) AS loan_count,
    1 - avg(recovered) AS actual_lgd_mean,
    1 - avg(estimate) AS predicted_lgd_mean,
    1 - median(recovered) AS actual_lgd_median,
    1 - median(estimate) AS predicted_lgd_median,
    abs(actual_lgd_mean - predicted_lgd_mean) AS abs_error
FROM ${_scored_book}
WHERE grade IS NOT NULL AND recovered IS NOT NULL AND estimate IS NOT NULL
GROUP BY grade
