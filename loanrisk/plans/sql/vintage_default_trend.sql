WITH months AS (
    SELECT
        date_trunc('month', issue_d)::DATE AS issue_month,
        count(*) AS total_loans,
        count(*) FILTER (is_bad) AS defaulted,
        100 * defaulted / total_loans AS default_rate_pct
    FROM ${_book}
    WHERE is_mature AND issue_d IS NOT NULL
    GROUP BY issue_month
    HAVING total_loans >= 50
)
SELECT *, if(count(*) OVER () >= 6, avg(default_rate_pct) OVER neighbours, NULL) AS moving_avg_pct
FROM months
WINDOW neighbours AS (ORDER BY issue_month ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
