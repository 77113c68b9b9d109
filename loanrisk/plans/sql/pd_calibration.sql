SELECT
    dimension,
    segment,
    count(*) AS loan_count,
    avg(bad) AS actual_default_rate,
    avg(pd_score) AS predicted_avg_pd,
    median(pd_score) AS predicted_median_pd,
    abs(actual_default_rate - predicted_avg_pd) AS abs_error
FROM ${_default_scores} UNPIVOT (segment FOR dimension IN (grade, term))
GROUP BY dimension, segment
