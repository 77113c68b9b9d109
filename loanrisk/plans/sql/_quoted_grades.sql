-- The grades that have seen a loss, with their rates as exact four-place decimals.
SELECT
    grade,
    count(*) AS loans,
    count(*) FILTER (is_mature) AS mature,
    count(*) FILTER (is_bad) AS bad,
    sum(funded_amnt) AS exposure,
    avg(funded_amnt) AS mean_exposure,
    sum(funded_amnt) FILTER (is_mature) AS mature_exposure,
    avg(funded_amnt) FILTER (is_mature) AS mean_mature_exposure,
    round((bad / mature)::DECIMAL(28, 13), 4) AS pd4,
    round(avg(1 - recovered)::DECIMAL(28, 13), 4) AS lgd4,
    round(avg(recovered)::DECIMAL(28, 13), 4) AS recovery4
FROM ${_book}
WHERE grade IS NOT NULL
GROUP BY grade
HAVING bool_or(is_loss)
