WITH shocked AS (
    SELECT *, unnest((SELECT list(stress_scenarios) FROM stress_scenarios), recursive := true)
    FROM ${el_whole_book}
),
valued AS (
    SELECT
        scenario,
        grade,
        least(1, pd * pd_shock) AS stressed_pd,
        if(lgd IS NULL, NULL, least(1, lgd * lgd_shock)) AS stressed_lgd,
        total_el AS baseline_el,
        stressed_pd * stressed_lgd * total_ead AS stressed_el
    FROM shocked
)
SELECT
    *,
    sum(stressed_el - baseline_el) OVER book AS total_increase,
    if(sum(baseline_el) OVER book > 0, 100 * total_increase / sum(baseline_el) OVER book, 0)
        AS total_increase_pct
FROM valued
WINDOW book AS (PARTITION BY scenario)
