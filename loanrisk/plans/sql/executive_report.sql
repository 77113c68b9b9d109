WITH loss AS ${el_whole_book},
shares AS ${concentration_by_count},
figures AS (
    SELECT
        count(*) AS total_loans,
        sum(funded_amnt) AS total_funded,
        (SELECT avg(avg_interest_rate) FROM ${portfolio_by_grade}) AS avg_int_rate,
        avg(int_rate) AS loan_avg_int_rate,
        count(*) FILTER (is_mature) AS total_mature,
        count(*) FILTER (is_bad) AS total_defaults,
        coalesce(avg(is_bad::INT) FILTER (is_mature), 0) AS default_rate,
        (SELECT coalesce(sum(total_el), 0) FROM loss) AS total_el,
        (SELECT coalesce(sum(total_el) / nullif(sum(total_ead), 0), 0) FROM loss) AS el_share,
        (SELECT coalesce(avg(avg_lgd), 0) FROM ${lgd_by_grade} WHERE NOT is_total) AS avg_lgd,
        (SELECT sum(hhi_contrib) FROM shares WHERE segment_type = 'grade') AS grade_hhi,
        (SELECT sum(hhi_contrib) FROM shares WHERE segment_type = 'purpose') AS purpose_hhi
    FROM ${_book}
)
SELECT
    *,
    grade_hhi + purpose_hhi AS total_hhi,
    CASE
        WHEN total_hhi > 2500 THEN 'Highly Concentrated'
        WHEN total_hhi > 1500 THEN 'Moderately Concentrated'
        ELSE 'Well Diversified'
    END AS hhi_label
FROM figures
