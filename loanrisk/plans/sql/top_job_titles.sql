SELECT
    ${_stated} AS emp_title,
    count(*) AS title_count,
    row_number() OVER (ORDER BY count(*) DESC, text)::INT AS title_rank
FROM (SELECT emp_title AS text FROM loan_tape)
WHERE emp_title IS NOT NULL
GROUP BY text
QUALIFY title_rank <= 20
