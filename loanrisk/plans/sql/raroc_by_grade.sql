SELECT
    grade,
    n_loans,
    total_ead,
    avg_int_rate,
    pd,
    lgd,
    avg_int_rate / 100 * total_ead AS interest_income,
    total_el AS expected_loss,
    interest_income - total_el AS net_income,
    (2.5 + 0.5 * ((pd >= 0.1)::INT + (pd >= 0.2)::INT + (pd >= 0.3)::INT))::DOUBLE AS ul_factor,
    total_el * ul_factor AS economic_capital,
    if(economic_capital > 0, net_income / economic_capital, 0) AS raroc,
    if(total_ead > 0, 10000 * net_income / total_ead, 0) AS spread_over_el_bps
FROM ${historical_rates}
JOIN (SELECT grade, avg(int_rate) AS avg_int_rate FROM loans_master GROUP BY grade) USING (grade)
