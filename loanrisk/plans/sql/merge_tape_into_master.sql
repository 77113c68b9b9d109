SELECT
    id, change_type, member_id, grade, loan_status, issue_d, funded_amnt, total_pymnt,
    last_pymnt_d, zip_code, median_income_2024
FROM ${_merged_book}
