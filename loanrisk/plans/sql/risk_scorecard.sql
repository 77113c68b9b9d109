WITH weighted AS (
    SELECT loan.*, pd, lgd, coalesce(funded_amnt, 0) / nullif(sum(funded_amnt) OVER (), 0) AS weight
    FROM ${_book} AS loan
    JOIN ${historical_rates} AS rates ON loan.grade IS NOT DISTINCT FROM rates.grade
)
SELECT
    count(*) AS total_loans,
    coalesce(sum(funded_amnt), 0) AS total_exposure,
    sum(weight * pd) AS wavg_pd,
    sum(weight * lgd) AS wavg_lgd,
    wavg_pd * wavg_lgd AS wavg_el_rate,
    sum(weight * if(tier LIKE 'A-B%', 1, 0)) AS prime_share,
    sum(weight * if(tier LIKE 'C-D%', 1, 0)) AS near_prime_share,
    sum(weight * if(tier LIKE 'E-G%', 1, 0)) AS subprime_share,
    sum(weight * if(purpose IN ('small_business', 'medical', 'moving'), 1, 0))
        AS high_risk_purpose_share,
    avg(if(fico < 660, 1, 0)) AS low_fico_share,
    avg(if(dti > 25, 1, 0)) AS high_dti_share
FROM weighted
