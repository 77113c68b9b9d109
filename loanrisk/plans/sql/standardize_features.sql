WITH inputs AS (SELECT * EXCLUDE credit_utilization_combined FROM ${_coded_inputs})
SELECT
    id,
    (
        COLUMNS(* EXCLUDE (id, is_labelled))
        - avg(COLUMNS(* EXCLUDE (id, is_labelled))) FILTER (is_labelled) OVER ()
    ) / coalesce(
        nullif(stddev_pop(COLUMNS(* EXCLUDE (id, is_labelled))) FILTER (is_labelled) OVER (), 0), 1
    ) AS "z_\0"
FROM inputs
