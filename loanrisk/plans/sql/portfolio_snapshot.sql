SELECT
    count(*) AS total_loans,
    count(DISTINCT grade) AS num_grades,
    count(DISTINCT purpose) AS num_purposes,
    sum(loan_amnt) AS total_loan_amount,
    avg(loan_amnt) AS avg_loan_amount,
    sum(funded_amnt) AS total_funded_amount,
    avg(funded_amnt) AS avg_funded_amount,
    avg(int_rate) AS avg_interest_rate,
    min(int_rate) AS min_interest_rate,
    max(int_rate) AS max_interest_rate,
    avg(annual_inc) AS avg_annual_income,
    avg(dti) AS avg_dti,
    avg(fico) AS avg_fico_score,
    min(issue_d) AS earliest_issue_date,
    max(issue_d) AS latest_issue_date,
    count(DISTINCT zip_code) AS num_zip_regions
FROM ${_book}
