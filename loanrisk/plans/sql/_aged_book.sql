-- The loans, with the months from their issue to their last payment.
SELECT
    *,
    greatest(0, date_diff('month', issue_d, if(
        regexp_full_match(last_pymnt_d, '[A-Za-z]{3}-[0-9]{4}') AND last_pymnt_d NOT LIKE '%-0000',
        try_strptime(last_pymnt_d, '%b-%Y')::DATE,
        NULL
    )))::INT AS months_on_book
FROM ${_book}
