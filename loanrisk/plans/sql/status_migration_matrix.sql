SELECT
    grade,
    count(*) AS loan_count,
    100 * avg((standing = 'paid')::INT) AS fully_paid_pct,
    100 * avg((standing = 'current')::INT) AS current_pct,
    100 * avg((standing = 'delinquent')::INT) AS delinquent_pct,
    100 * avg((standing = 'defaulted')::INT) AS default_pct
FROM ${_book}
WHERE grade IS NOT NULL AND standing IS NOT NULL
GROUP BY grade
