WITH mature AS (SELECT * FROM ${_book} WHERE is_mature),
measured AS (
    SELECT 'dti' AS measure, dti AS x, 0 AS start, 5 AS width, is_bad
    FROM mature WHERE dti IS NOT NULL
    UNION ALL
    SELECT 'fico', fico, 640, 21, is_bad
    FROM mature WHERE fico_range_low IS NOT NULL
),
placed AS (
    SELECT *, CASE
        WHEN x < start THEN 0
        WHEN x >= start + 10 * width THEN 11
        ELSE floor((x - start) / width) + 1
    END::INT AS bucket
    FROM measured
)
SELECT
    measure,
    bucket,
    start + (bucket - 1) * width AS bucket_low,
    start + bucket * width AS bucket_high,
    count(*) AS total_loans,
    count(*) FILTER (is_bad) AS defaulted,
    100 * defaulted / total_loans AS default_rate_pct
FROM placed
GROUP BY measure, bucket, start, width
