WITH book AS (SELECT *, date_trunc('month', issue_d) AS month FROM ${_book}),
table_rows (table_name, loans) AS (
    SELECT 'portfolio_summary', count(*) FROM book GROUP BY grade UNION ALL
    SELECT 'grade_distribution', count(*) FROM book GROUP BY grade UNION ALL
    SELECT 'loan_status_distribution', count(*) FROM book GROUP BY loan_status UNION ALL
    SELECT 'term_distribution', count(*) FROM book GROUP BY term UNION ALL
    SELECT 'home_ownership_distribution', count(*) FROM book GROUP BY home_ownership UNION ALL
    SELECT 'int_rate_by_grade', count(*) FROM book WHERE int_rate IS NOT NULL
        GROUP BY grade UNION ALL
    SELECT 'issuance_trend', count(*) FROM book WHERE issue_d IS NOT NULL GROUP BY month UNION ALL
    SELECT 'default_rates_by_grade', count(*) FROM book WHERE is_mature GROUP BY grade UNION ALL
    SELECT 'default_by_home_ownership', count(*) FROM book WHERE is_mature
        GROUP BY home_ownership UNION ALL
    SELECT 'default_by_purpose', count(*) FROM book WHERE is_mature
        GROUP BY purpose HAVING count(*) >= 100 UNION ALL
    SELECT 'default_rates_over_time', count(*) FROM book WHERE is_mature AND issue_d IS NOT NULL
        GROUP BY month HAVING count(*) >= 100 UNION ALL
    SELECT 'lgd_by_grade', count(*) FROM book WHERE is_loss GROUP BY grade UNION ALL
    SELECT 'purpose_distribution', 1 FROM ${top_purposes} UNION ALL
    SELECT 'state_distribution', 1 FROM ${top_states} UNION ALL
    SELECT 'funded_amount_distribution', 1 FROM ${funded_histogram} UNION ALL
    SELECT 'income_distribution', 1 FROM ${income_histogram} UNION ALL
    SELECT 'emp_length_distribution', 1 FROM ${portfolio_by_emp_length} UNION ALL
    SELECT 'el_by_grade', 1 FROM ${el_whole_book} UNION ALL
    SELECT 'concentration_metrics', 1 FROM ${concentration_by_count} UNION ALL
    SELECT 'default_by_dti_bucket', 1 FROM ${default_rate_by_bucket}
        WHERE measure = 'dti' UNION ALL
    SELECT 'default_by_fico_bucket', 1 FROM ${default_rate_by_bucket}
        WHERE measure = 'fico'
)
SELECT table_name, count(loans) AS row_count
FROM unnest([
    'portfolio_summary', 'grade_distribution', 'loan_status_distribution', 'term_distribution',
    'home_ownership_distribution', 'int_rate_by_grade', 'issuance_trend',
    'default_rates_by_grade', 'default_by_home_ownership', 'default_by_purpose',
    'default_rates_over_time', 'lgd_by_grade', 'purpose_distribution', 'state_distribution',
    'funded_amount_distribution', 'income_distribution', 'emp_length_distribution',
    'el_by_grade', 'concentration_metrics', 'default_by_dti_bucket', 'default_by_fico_bucket'
]) AS tables (table_name)
LEFT JOIN table_rows USING (table_name)
GROUP BY table_name
