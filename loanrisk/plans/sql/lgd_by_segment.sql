SELECT
    dimension,
    segment,
    count(*) AS total_defaulted,
    avg(1 - recovered) AS avg_lgd,
    avg(recovered) AS avg_recovery_rate,
    avg(funded_amnt) AS avg_exposure,
    avg(funded_amnt - total_pymnt) AS avg_loss_amount,
    sum(funded_amnt - total_pymnt) AS total_loss_amount
FROM ${_book} UNPIVOT INCLUDE NULLS (segment FOR dimension IN (tier, term, purpose))
WHERE is_loss
GROUP BY dimension, segment
QUALIFY dimension <> 'purpose' OR (
    total_defaulted >= 500
    AND row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, segment NULLS LAST) <= 10
)
