WITH profile AS (SELECT * FROM ${tape_column_profile} WHERE NOT dropped),
prefixes AS ${census_by_zip3},
ruled AS (
    SELECT
        *,
        (SELECT list(column_name) FROM profile) AS kept,
        (SELECT map(list(column_name), list(median_value)) FROM profile) AS fill
    FROM ${_titled_tape}
),
filled AS (
    SELECT
        row_no,
        id,
        if('member_id' IN kept,
            coalesce(member_id, floor(fill['member_id'])::BIGINT), NULL
        ) AS member_id,
        if('loan_amnt' IN kept, coalesce(loan_amnt, fill['loan_amnt']), NULL) AS loan_amnt,
        if('funded_amnt' IN kept, coalesce(funded_amnt, fill['funded_amnt']), NULL) AS funded_amnt,
        if('funded_amnt_inv' IN kept,
            coalesce(funded_amnt_inv, fill['funded_amnt_inv']), NULL
        ) AS funded_amnt_inv,
        if('term' IN kept, coalesce(term, 'Unknown'), NULL) AS term,
        if('int_rate' IN kept, coalesce(int_rate, fill['int_rate']), NULL) AS int_rate,
        if('installment' IN kept, coalesce(installment, fill['installment']), NULL) AS installment,
        if('grade' IN kept, coalesce(grade, 'Unknown'), NULL) AS grade,
        if('sub_grade' IN kept, coalesce(sub_grade, 'Unknown'), NULL) AS sub_grade,
        if('emp_title' IN kept, coalesce(emp_title, 'Unknown'), NULL) AS emp_title,
        if('emp_length' IN kept, coalesce(emp_length, fill['emp_length']), NULL) AS emp_length,
        if('home_ownership' IN kept, coalesce(home_ownership, 'Unknown'), NULL) AS home_ownership,
        if('annual_inc' IN kept, coalesce(annual_inc, fill['annual_inc']), NULL) AS annual_inc,
        if('verification_status' IN kept,
            coalesce(verification_status, 'Unknown'), NULL
        ) AS verification_status,
        if('issue_d' IN kept, issue_d, NULL) AS issue_d,
        if('loan_status' IN kept, coalesce(loan_status, 'Unknown'), NULL) AS loan_status,
        if('purpose' IN kept, coalesce(purpose, 'Unknown'), NULL) AS purpose,
        if('dti' IN kept, coalesce(dti, fill['dti']), NULL) AS dti,
        if('delinq_2yrs' IN kept, coalesce(delinq_2yrs, fill['delinq_2yrs']), NULL) AS delinq_2yrs,
        if('earliest_cr_line' IN kept, earliest_cr_line, NULL) AS earliest_cr_line,
        if('fico_range_low' IN kept,
            coalesce(fico_range_low, fill['fico_range_low']), NULL
        ) AS fico_range_low,
        if('fico_range_high' IN kept,
            coalesce(fico_range_high, fill['fico_range_high']), NULL
        ) AS fico_range_high,
        if('inq_last_6mths' IN kept,
            coalesce(inq_last_6mths, fill['inq_last_6mths']), NULL
        ) AS inq_last_6mths,
        if('open_acc' IN kept, coalesce(open_acc, fill['open_acc']), NULL) AS open_acc,
        if('pub_rec' IN kept, coalesce(pub_rec, fill['pub_rec']), NULL) AS pub_rec,
        if('revol_bal' IN kept, coalesce(revol_bal, fill['revol_bal']), NULL) AS revol_bal,
        if('revol_util' IN kept, coalesce(revol_util, fill['revol_util']), NULL) AS revol_util,
        if('total_acc' IN kept, coalesce(total_acc, fill['total_acc']), NULL) AS total_acc,
        if('total_pymnt' IN kept, coalesce(total_pymnt, fill['total_pymnt']), NULL) AS total_pymnt,
        if('total_rec_prncp' IN kept,
            coalesce(total_rec_prncp, fill['total_rec_prncp']), NULL
        ) AS total_rec_prncp,
        if('total_rec_int' IN kept,
            coalesce(total_rec_int, fill['total_rec_int']), NULL
        ) AS total_rec_int,
        if('last_pymnt_d' IN kept, coalesce(last_pymnt_d, 'Unknown'), NULL) AS last_pymnt_d,
        if('last_pymnt_amnt' IN kept,
            coalesce(last_pymnt_amnt, fill['last_pymnt_amnt']), NULL
        ) AS last_pymnt_amnt,
        if('credit_history_months' IN kept,
            coalesce(credit_history_months, fill['credit_history_months']), NULL
        ) AS credit_history_months,
        if('addr_state' IN kept, coalesce(addr_state, 'Unknown'), NULL) AS addr_state,
        if('zip_code' IN kept, left(coalesce(zip_code, 'Unknown'), 3), '000') AS zip_code
    FROM ruled
)
SELECT * EXCLUDE area_count FROM filled LEFT JOIN prefixes USING (zip_code)
