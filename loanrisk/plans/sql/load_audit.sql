SELECT id, loan_amnt, grade, zip_code, count(*) OVER () AS stored_rows
FROM loans_master
ORDER BY ALL NULLS LAST
LIMIT 5
