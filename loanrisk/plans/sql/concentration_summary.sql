WITH shares AS (
    SELECT
        dimension,
        segment,
        coalesce(sum(funded_amnt), 0)
            / (SELECT nullif(sum(funded_amnt), 0) FROM loans_master) AS part
    FROM loans_master UNPIVOT (segment FOR dimension IN (grade, purpose, term, home_ownership))
    GROUP BY dimension, segment
)
SELECT
    dimension,
    count(segment) AS n_groups,
    sum(part * part) AS hhi,
    if(n_groups > 1, (n_groups * hhi - 1) / (n_groups - 1), NULL) AS hhi_normalized,
    1 / nullif(hhi, 0) AS effective_n,
    list_sum(max(part, 3)) AS top_three_share,
    max(part) AS max_single_share
FROM (SELECT unnest(['grade', 'purpose', 'term', 'home_ownership']) AS dimension)
LEFT JOIN shares USING (dimension)
GROUP BY dimension
