SELECT addr_state, count(*) AS loan_count, sum(funded_amnt) AS total_funded
FROM loans_master
WHERE addr_state IS NOT NULL
GROUP BY ALL
ORDER BY loan_count DESC, addr_state
LIMIT 20
