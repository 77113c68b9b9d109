WITH matched AS (
    SELECT
        row_no,
        ${_stated} AS title,
        list_last([
            word FOR word IN [
                'manager', 'driver', 'teacher', 'owner', 'nurse', 'rn', 'engineer', 'analyst',
                'director', 'supervisor', 'admin', 'assistant', 'sales', 'accountant', 'police',
                'developer', 'programmer'
            ] IF list_contains(words, word)
        ]) AS keyword
    FROM (
        SELECT row_no, emp_title AS text, regexp_extract_all(lower(text), '[\pL\pN_]+') AS words
        FROM loan_tape
    )
)
SELECT
    row_no,
    CASE keyword
        WHEN 'rn' THEN 'Nurse'
        WHEN 'admin' THEN 'Administrator'
        WHEN 'police' THEN 'Police Officer'
        WHEN 'programmer' THEN 'Developer'
        ELSE coalesce(upper(keyword[1]) || keyword[2:], title, 'Unknown')
    END AS emp_title
FROM matched
