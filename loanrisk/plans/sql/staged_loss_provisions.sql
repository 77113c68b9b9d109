WITH live AS (
    SELECT
        *,
        CASE
            WHEN loan_status IN ('Issued', 'Current', 'In Grace Period', 'Late (16-30 days)') THEN 1
            WHEN loan_status = 'Late (31-120 days)' THEN 2
            WHEN loan_status = 'Default' THEN 3
        END AS stage,
        to_json([grade, term]) AS curve
    FROM ${_aged_book}
    WHERE stage IS NOT NULL
),
readings AS (
    SELECT
        curve,
        age,
        coalesce(min(survival) FILTER (months_on_book < age), 1) AS running,
        coalesce(max(cum_default) FILTER (months_on_book < age), 0) AS so_far,
        coalesce(max(cum_default) FILTER (months_on_book < age + 12), 0) AS in_a_year,
        coalesce(max(cum_default), 0) AS ever
    FROM (SELECT DISTINCT curve, months_on_book AS age FROM live)
    LEFT JOIN ${default_timing_curves} ON curve = to_json([grade, term])
    GROUP BY curve, age
),
staged AS (
    SELECT live.*, [(in_a_year - so_far) / running, (ever - so_far) / running, 1][stage] AS pd
    FROM live
    JOIN readings ON live.curve = readings.curve AND months_on_book = age
)
SELECT
    id,
    staged.grade,
    term,
    stage,
    months_on_book,
    staged.pd,
    lgd,
    funded_amnt AS ead,
    staged.pd * lgd * funded_amnt AS provision
FROM staged
JOIN ${historical_rates} AS rates ON staged.grade IS NOT DISTINCT FROM rates.grade
