-- The scored loans, with their outcomes and their expected loss by history and by score.
WITH outcomes AS (
    SELECT
        scored_loans.*,
        CASE standing WHEN 'defaulted' THEN 1 WHEN 'paid' THEN 0 END AS bad,
        bad = 1 OR loan_status = 'Fully Paid' AS is_labelled,
        if(bad = 1 AND funded_amnt > 0, total_pymnt / funded_amnt, NULL) AS recovered,
        if(recovery_score IS NULL, NULL, least(1, greatest(0, recovery_score))) AS estimate,
        coalesce(funded_amnt, 0) AS ead
    FROM scored_loans
    LEFT JOIN ${_statuses} USING (loan_status)
)
SELECT
    *,
    coalesce(if(grade IS NULL, NULL, avg(bad) OVER peers), 0.20) AS grade_pd,
    coalesce(if(grade IS NULL, NULL, avg(1 - recovered) OVER peers), 0.46) AS grade_lgd,
    coalesce(pd_score, grade_pd) AS model_pd,
    coalesce(1 - estimate, grade_lgd) AS model_lgd
FROM outcomes
WINDOW peers AS (PARTITION BY grade)
