WITH parsed AS (SELECT * EXCLUDE row_no FROM ${_titled_tape}),
summary AS (
    SELECT {
        'rows': count(*),
        'stated': count(COLUMNS(*)),
        'is_number': bool_or(typeof(COLUMNS(*)) IN ('DOUBLE', 'BIGINT')),
        'middle': median(try_cast(COLUMNS(*)::TEXT AS DOUBLE))
    }
    FROM parsed
),
facts AS (
    SELECT column_name, unnest(fact) FROM summary UNPIVOT (fact FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    rows AS n_rows,
    rows - stated AS null_count,
    null_count / nullif(rows, 0) AS null_share,
    2 * stated < rows AS dropped,
    if(is_number AND NOT dropped, middle, NULL) AS median_value
FROM facts
