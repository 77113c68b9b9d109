SELECT
    id,
    grade AS grade_code,
    sub_grade AS sub_grade_code,
    home_ownership AS home_ownership_code,
    verification_status AS verification_status_code,
    purpose AS purpose_code,
    term AS term_code
FROM ${_coded_inputs}
