SELECT
    dimension,
    segment,
    count(*) AS loan_count,
    sum(funded_amnt) AS total_exposure,
    100 * round(avg(is_bad::INT)::DECIMAL(28, 13), 4)::DOUBLE AS pd_pct,
    100 * round(avg(1 - recovered)::DECIMAL(28, 13), 4)::DOUBLE AS lgd_pct,
    pd_pct * lgd_pct / 100 AS el_rate_pct,
    el_rate_pct / 100 * total_exposure AS total_expected_loss
FROM ${_book} UNPIVOT (segment FOR dimension IN (tier, term, purpose))
WHERE is_mature
GROUP BY dimension, segment
HAVING bool_or(is_loss)
QUALIFY dimension <> 'purpose' OR row_number() OVER (
    PARTITION BY dimension ORDER BY total_expected_loss DESC NULLS LAST, segment
) <= 10
