WITH states AS (
    SELECT loan_status, CASE standing
        WHEN 'paid' THEN 'Fully Paid'
        WHEN 'current' THEN 'Current'
        WHEN 'delinquent' THEN 'Delinquent'
        ELSE 'Default'
    END AS state
    FROM ${_statuses}
),
reported AS (
    SELECT DISTINCT ON (parsed.id) parsed.id, coalesce(state, 'Other') AS new_state
    FROM ${parse_tape_fields} AS parsed
    LEFT JOIN states USING (loan_status)
    JOIN loan_tape USING (row_no)
    ORDER BY received_at DESC, row_no DESC
)
SELECT
    grade,
    coalesce(state, 'Other') AS from_state,
    coalesce(new_state, 'Not reported') AS to_state,
    count(*) AS loan_count,
    coalesce(sum(funded_amnt), 0) AS total_ead,
    100 * nullif(count(new_state), 0)
        / sum(count(new_state)) OVER (PARTITION BY grade, state) AS roll_rate_pct
FROM loans_master
LEFT JOIN states USING (loan_status)
LEFT JOIN reported USING (id)
GROUP BY grade, state, new_state
