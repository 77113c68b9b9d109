-- The inputs of both models, and whether the default model learns from the loan.
SELECT
    id,
    coalesce(loan.loan_amnt, 0) AS loan_amnt,
    coalesce(loan.funded_amnt, 0) AS funded_amnt,
    coalesce(loan.term, 'Unknown') AS term,
    coalesce(loan.int_rate, 0) AS int_rate,
    coalesce(loan.grade, 'Unknown') AS grade,
    coalesce(loan.sub_grade, 'Unknown') AS sub_grade,
    coalesce(loan.emp_length, 0) AS emp_length,
    coalesce(loan.home_ownership, 'Unknown') AS home_ownership,
    coalesce(loan.annual_inc, 0) AS annual_inc,
    coalesce(loan.verification_status, 'Unknown') AS verification_status,
    coalesce(loan.purpose, 'Unknown') AS purpose,
    coalesce(loan.dti, 0) AS dti,
    coalesce(loan.delinq_2yrs, 0) AS delinq_2yrs,
    coalesce(loan.fico_range_low, 0) AS fico_range_low,
    coalesce(loan.fico_range_high, 0) AS fico_range_high,
    coalesce(loan.inq_last_6mths, 0) AS inq_last_6mths,
    coalesce(loan.open_acc, 0) AS open_acc,
    coalesce(loan.pub_rec, 0) AS pub_rec,
    coalesce(loan.revol_bal, 0) AS revol_bal,
    coalesce(loan.revol_util, 0) AS revol_util,
    coalesce(loan.total_acc, 0) AS total_acc,
    coalesce(loan.credit_history_months, 0) AS credit_history_months,
    coalesce(loan.median_income_2024, 0) AS median_income_2024,
    coalesce(loan.housing_cost_2024, 0) AS housing_cost_2024,
    coalesce(loan.income_growth_22_23, 0) AS income_growth_22_23,
    coalesce(loan.income_growth_23_24, 0) AS income_growth_23_24,
    coalesce(fico, 0) AS fico_midpoint,
    coalesce(loan.loan_amnt / income, 0) AS loan_to_income,
    coalesce(loan.int_rate / 100 * loan.loan_amnt / income, 0) AS monthly_burden,
    coalesce(loan.revol_bal / income, 0) AS credit_utilization_combined,
    is_labelled
FROM (SELECT *, if(annual_inc > 0, annual_inc, NULL) AS income FROM ${_book}) AS loan
