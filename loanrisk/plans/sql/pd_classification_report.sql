WITH scores AS ${_default_scores},
classes AS (
    SELECT
        label,
        coalesce((SELECT avg((bad = flagged)::INT) FROM scores WHERE flagged = class), 0) AS p,
        coalesce((SELECT avg((bad = flagged)::INT) FROM scores WHERE bad = class), 0) AS r,
        (SELECT count(*) FROM scores WHERE bad = class) AS n
    FROM (VALUES ('Non-Default', 0), ('Default', 1)) AS known (label, class)
),
lines AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM classes)
SELECT label, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM lines
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM lines
UNION ALL
SELECT 'weighted avg', sum(n * COLUMNS('^[prf]$')) / greatest(sum(n), 1), sum(n)::BIGINT FROM lines
