SELECT id, grade, funded_amnt, total_pymnt, recovered AS recovery_rate, 1 - recovered AS lgd
FROM ${_book}
WHERE recovered IS NOT NULL
