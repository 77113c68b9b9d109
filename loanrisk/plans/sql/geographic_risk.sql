WITH prefixes AS (
    SELECT
        zip_code,
        count(*) FILTER (is_mature) AS loan_count,
        round((avg(is_bad::INT) FILTER (is_mature))::DECIMAL(28, 13), 4) AS pd,
        round(avg(1 - recovered)::DECIMAL(28, 13), 4) AS lgd,
        avg(median_income_2024) AS avg_median_income,
        avg(income_growth_22_23) AS avg_income_growth_22_23,
        avg(income_growth_23_24) AS avg_income_growth_23_24
    FROM ${_book}
    WHERE zip_code IS NOT NULL
    GROUP BY zip_code
    HAVING loan_count >= 500 AND count(*) FILTER (is_loss) >= 100
)
SELECT
    zip_code,
    loan_count,
    (100 * pd)::DOUBLE AS pd_pct,
    (100 * lgd)::DOUBLE AS lgd_pct,
    (100 * pd * lgd)::DOUBLE AS el_rate_pct,
    COLUMNS('^avg_')
FROM prefixes
ORDER BY el_rate_pct DESC NULLS LAST, zip_code
LIMIT 20
