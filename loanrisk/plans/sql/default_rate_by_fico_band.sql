WITH banded AS (
    SELECT
        is_bad,
        CASE
            WHEN fico < 640 THEN 0
            WHEN fico >= 850 THEN 8
            ELSE floor((fico - 640) / 30) + 1
        END::INT AS fico_bucket
    FROM ${_book}
    WHERE is_mature
)
SELECT
    fico_bucket,
    CASE
        WHEN fico_bucket = 8 THEN '780+'
        WHEN fico_bucket > 0 THEN concat(620 + 20 * fico_bucket, '-', 640 + 20 * fico_bucket)
        ELSE 'Below 640'
    END AS fico_range_label,
    610 + 30 * nullif(fico_bucket, 0) AS fico_low,
    640 + 30 * nullif(fico_bucket, 8) AS fico_high,
    count(*) AS total_loans,
    count(*) FILTER (is_bad) AS defaulted,
    100 * defaulted / total_loans AS default_rate_pct
FROM banded
GROUP BY fico_bucket
