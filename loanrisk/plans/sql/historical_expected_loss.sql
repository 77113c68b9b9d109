SELECT id, loan.grade, sub_grade, funded_amnt AS ead, pd, lgd, pd * lgd * funded_amnt AS el
FROM loans_master AS loan
JOIN ${historical_rates} AS rates ON loan.grade IS NOT DISTINCT FROM rates.grade
