WITH counted AS (
    SELECT
        grade,
        term,
        months_on_book,
        sum(count(*)) OVER (PARTITION BY grade, term ORDER BY months_on_book DESC)::BIGINT
            AS at_risk,
        count(*) FILTER (is_bad) AS n_defaulted,
        count(*) FILTER (is_mature AND NOT is_bad) AS n_paid,
        count(*) FILTER (NOT is_mature) AS n_open
    FROM ${_aged_book}
    WHERE issue_d IS NOT NULL
    GROUP BY grade, term, months_on_book
),
surviving AS (
    SELECT
        *,
        product(1 - (n_defaulted + n_paid) / at_risk) OVER curve AS survival,
        coalesce(
            product(1 - (n_defaulted + n_paid) / at_risk)
                OVER (curve ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            1
        ) AS reached
    FROM counted
    WINDOW curve AS (PARTITION BY grade, term ORDER BY months_on_book)
)
SELECT
    * EXCLUDE (reached),
    sum(reached * n_defaulted / at_risk) OVER curve AS cum_default,
    sum(reached * n_paid / at_risk) OVER curve AS cum_paid
FROM surviving
WINDOW curve AS (PARTITION BY grade, term ORDER BY months_on_book)
