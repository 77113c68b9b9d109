WITH book AS (SELECT *, date_trunc('month', issue_d) AS month FROM ${_book}),
table_rows (table_name, loans) AS (
    SELECT 'portfolio_by_grade', count(*) FROM book GROUP BY grade UNION ALL
    SELECT 'concentration_grade', count(*) FROM book GROUP BY grade UNION ALL
    SELECT 'int_rate_by_grade', count(*) FROM book GROUP BY grade UNION ALL
    SELECT 'fico_by_grade', count(*) FROM book GROUP BY grade UNION ALL
    SELECT 'dti_by_grade', count(*) FROM book GROUP BY grade UNION ALL
    SELECT 'income_by_grade', count(*) FROM book GROUP BY grade UNION ALL
    SELECT 'delinquency_by_grade', count(*) FROM book GROUP BY grade UNION ALL
    SELECT 'inquiry_by_grade', count(*) FROM book GROUP BY grade UNION ALL
    SELECT 'portfolio_by_term', count(*) FROM book GROUP BY term UNION ALL
    SELECT 'concentration_term', count(*) FROM book GROUP BY term UNION ALL
    SELECT 'portfolio_by_grade_term', count(*) FROM book GROUP BY grade, term UNION ALL
    SELECT 'verification_by_grade', count(*) FROM book
        GROUP BY grade, verification_status UNION ALL
    SELECT 'loan_status', count(*) FROM book GROUP BY loan_status UNION ALL
    SELECT 'concentration_purpose', count(*) FROM book GROUP BY purpose UNION ALL
    SELECT 'concentration_state', count(*) FROM book GROUP BY left(zip_code, 1) UNION ALL
    SELECT 'issuance_by_month', count(*) FROM book WHERE issue_d IS NOT NULL
        GROUP BY month UNION ALL
    SELECT 'issuance_by_year', count(*) FROM book WHERE issue_d IS NOT NULL
        GROUP BY year(issue_d) UNION ALL
    SELECT 'default_by_grade', count(*) FROM book WHERE is_mature GROUP BY grade UNION ALL
    SELECT 'default_by_term', count(*) FROM book WHERE is_mature GROUP BY term UNION ALL
    SELECT 'default_by_purpose', count(*) FROM book WHERE is_mature GROUP BY purpose UNION ALL
    SELECT 'default_by_home_ownership', count(*) FROM book WHERE is_mature
        GROUP BY home_ownership UNION ALL
    SELECT 'lgd_by_grade', count(*) FROM book WHERE is_loss GROUP BY grade UNION ALL
    SELECT 'lgd_by_term', count(*) FROM book WHERE is_loss GROUP BY term UNION ALL
    SELECT 'expected_loss', loan_count FROM ${el_by_grade} UNION ALL
    SELECT 'zip_summary', total_loans FROM ${zip_summary} UNION ALL
    SELECT 'census_enrichment', loan_count FROM ${census_enrichment}
)
SELECT table_name, count(loans) AS row_count, coalesce(sum(loans), 0)::BIGINT AS loans_covered
FROM unnest([
    'portfolio_by_grade', 'concentration_grade', 'int_rate_by_grade', 'fico_by_grade',
    'dti_by_grade', 'income_by_grade', 'delinquency_by_grade', 'inquiry_by_grade',
    'portfolio_by_term', 'concentration_term', 'portfolio_by_grade_term',
    'verification_by_grade', 'loan_status', 'concentration_purpose', 'concentration_state',
    'issuance_by_month', 'issuance_by_year', 'default_by_grade', 'default_by_term',
    'default_by_purpose', 'default_by_home_ownership', 'lgd_by_grade', 'lgd_by_term',
    'expected_loss', 'zip_summary', 'census_enrichment'
]) AS tables (table_name)
LEFT JOIN table_rows USING (table_name)
GROUP BY table_name
