-- The book after the newest row of each loan on the tape has been merged into it.
WITH incoming AS (
    SELECT DISTINCT ON (loaded.id) loaded.*
    FROM ${load_loans_master} AS loaded
    JOIN loan_tape USING (row_no)
    ORDER BY received_at DESC, row_no DESC
)
SELECT *, 'kept' AS change_type FROM loans_master WHERE id NOT IN (SELECT id FROM incoming)
UNION ALL BY NAME
SELECT *, if(id IN (SELECT id FROM loans_master), 'updated', 'inserted') AS change_type
FROM incoming
