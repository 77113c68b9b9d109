-- The loans, with the populations they belong to and the measures that reports share.
SELECT
    loans_master.*,
    standing,
    coalesce(standing = 'defaulted', false) AS is_bad,
    coalesce(standing IN ('defaulted', 'paid'), false) AS is_mature,
    coalesce(is_bad AND funded_amnt > 0, false) AS is_loss,
    coalesce(is_bad OR loan_status = 'Fully Paid', false) AS is_labelled,
    if(is_loss, total_pymnt / funded_amnt, NULL) AS recovered,
    (fico_range_low + fico_range_high) / 2 AS fico,
    CASE
        WHEN grade IN ('A', 'B') THEN 'A-B (Prime)'
        WHEN grade IN ('C', 'D') THEN 'C-D (Near-Prime)'
        WHEN grade IN ('E', 'F', 'G') THEN 'E-G (Subprime)'
    END AS tier
FROM loans_master
LEFT JOIN ${_statuses} USING (loan_status)
