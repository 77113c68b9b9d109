-- AUC by the rank-sum formula, with tied scores at their mean rank.
WITH ranked AS (
    SELECT *, (rank() OVER (ORDER BY pd_score) + count(*) OVER (ORDER BY pd_score)) / 2 AS place
    FROM ${_default_scores}
)
SELECT
    count(*) AS n_loans,
    count(*) FILTER (bad = 1 AND flagged = 1) AS tp,
    count(*) FILTER (bad = 0 AND flagged = 1) AS fp,
    count(*) FILTER (bad = 1 AND flagged = 0) AS fn,
    count(*) FILTER (bad = 0 AND flagged = 0) AS tn,
    coalesce(avg(bad), 0) AS default_rate,
    (avg(place) FILTER (bad = 1) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS auc_roc,
    coalesce(avg((bad = flagged)::INT), 0) AS accuracy,
    coalesce(avg(bad) FILTER (flagged = 1), 0) AS precision_score,
    coalesce(avg(flagged) FILTER (bad = 1), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM ranked
