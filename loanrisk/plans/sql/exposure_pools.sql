SELECT
    grade,
    left(tier, 3) AS risk_segment,
    pd,
    lgd,
    CASE risk_segment WHEN 'A-B' THEN 0.15 WHEN 'E-G' THEN 0.25 ELSE 0.20 END::DOUBLE AS rho,
    n_loans,
    total_ead,
    avg_ead
FROM ${historical_rates}
JOIN (SELECT grade, tier, avg(funded_amnt) AS avg_ead FROM ${_book} GROUP BY ALL) USING (grade)
