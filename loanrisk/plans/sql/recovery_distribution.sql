WITH losses AS (SELECT recovered FROM ${_book} WHERE is_loss)
SELECT
    CASE
        WHEN recovered >= 1 THEN '100%+ (Full Recovery)'
        WHEN recovered >= 0.8 THEN '80-100%'
        WHEN recovered >= 0.6 THEN '60-80%'
        WHEN recovered >= 0.4 THEN '40-60%'
        WHEN recovered >= 0.2 THEN '20-40%'
        WHEN recovered >= 0 THEN '0-20%'
        ELSE 'Negative Recovery'
    END AS recovery_bucket,
    count(*) AS total_loans,
    100 * total_loans / (SELECT count(*) FROM losses) AS pct_of_defaulted
FROM losses
GROUP BY recovery_bucket
