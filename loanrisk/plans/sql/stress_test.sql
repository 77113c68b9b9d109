WITH shocked AS (
    SELECT
        grade,
        coalesce(ead, 0) AS ead,
        unnest([
            'Baseline', 'Mild Recession', 'Moderate Recession', 'Severe Recession', 'Stagflation'
        ]) AS scenario,
        least(1, greatest(0, pd * unnest([1, 1.3, 1.8, 2.5, 2]))) AS new_pd,
        least(1, greatest(0, lgd * unnest([1, 1.1, 1.2, 1.35, 1.25]))) AS new_lgd
    FROM ${historical_expected_loss}
),
summed AS (
    SELECT
        scenario,
        grouping(grade) = 1 AS is_total,
        grade,
        sum(ead) AS total_ead,
        avg(new_pd) AS pd_shocked,
        avg(new_lgd) AS lgd_shocked,
        sum(new_pd * new_lgd * ead) AS el,
        if(total_ead > 0, el / total_ead, 0) AS el_rate
    FROM shocked
    GROUP BY scenario, ROLLUP (grade)
)
SELECT
    *,
    if(is_total, el - max(el) FILTER (is_total AND scenario = 'Baseline') OVER (), NULL)
        AS el_increase
FROM summed
WHERE is_total OR grade IS NOT NULL
