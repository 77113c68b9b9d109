SELECT
    pd_score AS threshold,
    (sum(sum(bad)) OVER downwards)::BIGINT AS tp,
    (sum(sum(1 - bad)) OVER downwards)::BIGINT AS fp,
    tp / nullif(sum(sum(bad)) OVER (), 0) AS tpr,
    fp / nullif(sum(sum(1 - bad)) OVER (), 0) AS fpr
FROM ${_default_scores}
GROUP BY pd_score
WINDOW downwards AS (ORDER BY pd_score DESC)
