WITH newest AS (
    SELECT DISTINCT ON (parsed.id) parsed.*
    FROM ${parse_tape_fields} AS parsed
    JOIN loan_tape USING (row_no)
    ORDER BY received_at DESC, row_no DESC
),
outcomes AS (
    SELECT
        grade,
        funded_amnt,
        CASE standing WHEN 'defaulted' THEN 1 WHEN 'paid' THEN 0 END AS bad,
        if(bad = 1 AND funded_amnt > 0, total_pymnt / funded_amnt, NULL) AS recovered
    FROM newest
    LEFT JOIN ${_statuses} USING (loan_status)
)
SELECT
    grade,
    count(*) AS n_loans,
    count(bad) AS mature_loans,
    count(*) FILTER (bad = 1) AS defaulted_loans,
    coalesce(avg(bad) FILTER (grade IS NOT NULL), 0.20) AS pd,
    coalesce(avg(1 - recovered) FILTER (grade IS NOT NULL), 0.46) AS lgd,
    coalesce(sum(funded_amnt), 0) AS total_ead,
    pd * lgd * total_ead AS total_el
FROM outcomes
GROUP BY grade
