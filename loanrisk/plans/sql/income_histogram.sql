WITH placed AS (
    SELECT *, if(annual_inc < 0, 0, floor(annual_inc / 20000) + 1)::INT AS bucket
    FROM loans_master
    WHERE annual_inc < 300000
)
SELECT
    bucket,
    (bucket - 1) * 20000 AS income_low,
    bucket * 20000 AS income_high,
    count(*) AS loan_count,
    avg(funded_amnt) AS avg_funded,
    avg(int_rate) AS avg_int_rate,
    avg(dti) AS avg_dti
FROM placed
GROUP BY bucket
