WITH placed AS (
    SELECT CASE
        WHEN funded_amnt < 0 THEN 0
        WHEN funded_amnt >= 40000 THEN 21
        ELSE floor(funded_amnt / 2000) + 1
    END::INT AS bucket
    FROM loans_master
)
SELECT
    bucket,
    (bucket - 1) * 2000 AS amount_low,
    bucket * 2000 AS amount_high,
    count(*) AS loan_count
FROM placed
GROUP BY bucket
