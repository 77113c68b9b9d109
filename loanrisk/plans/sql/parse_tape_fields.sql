WITH cells AS (
    SELECT
        row_no,
        field,
        CASE
            WHEN field IN ('int_rate', 'revol_util') THEN replace(raw, '%', '')
            WHEN field = 'emp_length' THEN if(raw = '< 1 year', '0', regexp_extract(raw, '[0-9]+'))
            ELSE raw
        END AS text
    FROM (SELECT * FROM loan_tape WHERE regexp_full_match(id, '[0-9]{1,18}'))
    UNPIVOT (raw FOR field IN (COLUMNS(* EXCLUDE (row_no, file_id, received_at))))
),
typed AS (
    SELECT
        row_no,
        field,
        ${_stated} AS stated,
        ${_number} AS number,
        if(regexp_full_match(text, '[0-9]{1,18}'), try_cast(text AS BIGINT), NULL) AS whole,
        if(
            regexp_full_match(text, '[A-Za-z]{3}-[0-9]{4}') AND text NOT LIKE '%-0000',
            try_strptime(text, '%b-%Y')::DATE,
            NULL
        ) AS month
    FROM cells
)
SELECT
    row_no,
    max(whole) FILTER (field = 'id') AS id,
    max(whole) FILTER (field = 'member_id') AS member_id,
    max(number) FILTER (field = 'loan_amnt') AS loan_amnt,
    max(number) FILTER (field = 'funded_amnt') AS funded_amnt,
    max(number) FILTER (field = 'funded_amnt_inv') AS funded_amnt_inv,
    max(stated) FILTER (field = 'term') AS term,
    max(number) FILTER (field = 'int_rate') AS int_rate,
    max(number) FILTER (field = 'installment') AS installment,
    max(stated) FILTER (field = 'grade') AS grade,
    max(stated) FILTER (field = 'sub_grade') AS sub_grade,
    max(stated) FILTER (field = 'emp_title') AS emp_title,
    max(number) FILTER (field = 'emp_length') AS emp_length,
    max(stated) FILTER (field = 'home_ownership') AS home_ownership,
    max(number) FILTER (field = 'annual_inc') AS annual_inc,
    max(stated) FILTER (field = 'verification_status') AS verification_status,
    max(month) FILTER (field = 'issue_d') AS issue_d,
    max(stated) FILTER (field = 'loan_status') AS loan_status,
    max(stated) FILTER (field = 'purpose') AS purpose,
    max(number) FILTER (field = 'dti') AS dti,
    max(number) FILTER (field = 'delinq_2yrs') AS delinq_2yrs,
    max(month) FILTER (field = 'earliest_cr_line') AS earliest_cr_line,
    max(number) FILTER (field = 'fico_range_low') AS fico_range_low,
    max(number) FILTER (field = 'fico_range_high') AS fico_range_high,
    max(number) FILTER (field = 'inq_last_6mths') AS inq_last_6mths,
    max(number) FILTER (field = 'open_acc') AS open_acc,
    max(number) FILTER (field = 'pub_rec') AS pub_rec,
    max(number) FILTER (field = 'revol_bal') AS revol_bal,
    max(number) FILTER (field = 'revol_util') AS revol_util,
    max(number) FILTER (field = 'total_acc') AS total_acc,
    max(number) FILTER (field = 'total_pymnt') AS total_pymnt,
    max(number) FILTER (field = 'total_rec_prncp') AS total_rec_prncp,
    max(number) FILTER (field = 'total_rec_int') AS total_rec_int,
    max(stated) FILTER (field = 'last_pymnt_d') AS last_pymnt_d,
    max(number) FILTER (field = 'last_pymnt_amnt') AS last_pymnt_amnt,
    if(issue_d >= earliest_cr_line, date_diff('month', earliest_cr_line, issue_d), NULL)::DOUBLE
        AS credit_history_months,
    max(stated) FILTER (field = 'addr_state') AS addr_state,
    max(stated) FILTER (field = 'zip_code') AS zip_code
FROM typed
GROUP BY row_no
