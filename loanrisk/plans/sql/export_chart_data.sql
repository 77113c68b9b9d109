WITH book AS (SELECT *, date_trunc('month', issue_d) AS month FROM ${_book}),
table_rows (table_name, loans) AS (
    SELECT 'portfolio_composition', count(*) FROM book GROUP BY grade UNION ALL
    SELECT 'loan_status_distribution', count(*) FROM book GROUP BY loan_status UNION ALL
    SELECT 'portfolio_by_term', count(*) FROM book GROUP BY term UNION ALL
    (SELECT 'portfolio_by_purpose', count(*) FROM book WHERE purpose IS NOT NULL
        GROUP BY purpose LIMIT 10) UNION ALL
    SELECT 'fico_by_grade', count(*) FROM book GROUP BY grade UNION ALL
    SELECT 'interest_rate_by_grade', count(*) FROM book WHERE int_rate IS NOT NULL
        GROUP BY grade UNION ALL
    SELECT 'dti_by_grade', count(*) FROM book WHERE dti IS NOT NULL GROUP BY grade UNION ALL
    SELECT 'income_by_grade', count(*) FROM book WHERE annual_inc > 0 GROUP BY grade UNION ALL
    SELECT 'monthly_issuance', count(*) FROM book WHERE issue_d IS NOT NULL
        GROUP BY month UNION ALL
    SELECT 'default_rate_by_grade', count(*) FROM book WHERE is_mature GROUP BY grade UNION ALL
    SELECT 'default_rate_by_term', count(*) FROM book WHERE is_mature GROUP BY term UNION ALL
    SELECT 'default_rate_by_year', count(*) FROM book WHERE is_mature AND issue_d IS NOT NULL
        GROUP BY year(issue_d) UNION ALL
    (SELECT 'default_rate_by_purpose', count(*) FROM book WHERE is_mature AND purpose IS NOT NULL
        GROUP BY purpose HAVING count(*) >= 100 LIMIT 12) UNION ALL
    SELECT 'lgd_by_grade', count(*) FROM book WHERE is_loss GROUP BY grade UNION ALL
    SELECT 'recovery_rate_by_grade', count(*) FROM book WHERE is_loss GROUP BY grade UNION ALL
    SELECT 'vintage_default_rate', 1 FROM ${vintage_default_trend} UNION ALL
    SELECT 'expected_loss_by_grade', 1 FROM ${_quoted_grades} UNION ALL
    SELECT 'risk_metrics_combined', 1 FROM ${_quoted_grades}
)
SELECT table_name, count(loans) AS row_count
FROM unnest([
    'portfolio_composition', 'loan_status_distribution', 'portfolio_by_term',
    'portfolio_by_purpose', 'fico_by_grade', 'interest_rate_by_grade', 'dti_by_grade',
    'income_by_grade', 'monthly_issuance', 'default_rate_by_grade', 'default_rate_by_term',
    'default_rate_by_year', 'default_rate_by_purpose', 'lgd_by_grade', 'recovery_rate_by_grade',
    'vintage_default_rate', 'expected_loss_by_grade', 'risk_metrics_combined'
]) AS tables (table_name)
LEFT JOIN table_rows USING (table_name)
GROUP BY table_name
