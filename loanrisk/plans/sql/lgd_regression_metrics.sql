WITH errors AS (SELECT recovered, recovered - estimate AS error FROM ${_scored_book})
SELECT
    count(*) AS n_loans,
    sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae,
    1 - avg(error * error) / nullif(var_pop(recovered), 0) AS r2,
    coalesce(100 * avg(abs(error / recovered)) FILTER (abs(recovered) > 1e-6), 0) AS mape
FROM errors
WHERE error IS NOT NULL
