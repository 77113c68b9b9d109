WITH shares AS (
    SELECT
        segment_type,
        segment,
        count(*) AS loan_count,
        sum(loan_amnt) AS total_amount,
        100 * total_amount / (SELECT nullif(sum(loan_amnt), 0) FROM loans_master) AS pct
    FROM (SELECT *, left(zip_code, 1) AS state FROM loans_master)
    UNPIVOT INCLUDE NULLS (segment FOR segment_type IN (grade, purpose, term, state))
    GROUP BY segment_type, segment
)
SELECT *, pct * pct AS hhi_contrib FROM shares
