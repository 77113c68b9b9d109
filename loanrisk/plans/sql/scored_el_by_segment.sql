SELECT
    dimension,
    segment,
    count(*) AS n_loans,
    sum(ead) AS total_ead,
    sum(model_pd * model_lgd * ead) AS total_el,
    total_el / nullif(total_ead, 0) AS el_rate
FROM ${_scored_book} UNPIVOT (segment FOR dimension IN (term, purpose))
GROUP BY dimension, segment
QUALIFY dimension = 'term'
    OR row_number() OVER (PARTITION BY dimension ORDER BY total_el DESC, segment) <= 10
