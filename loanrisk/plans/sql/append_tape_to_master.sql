SELECT
    year(issue_d)::INT AS issue_year,
    count(*) FILTER (row_no IS NULL) AS rows_before,
    count(row_no) AS rows_added,
    count(*) AS rows_after,
    count(DISTINCT id) AS distinct_ids,
    sum(funded_amnt) AS total_funded
FROM (SELECT * FROM loans_master UNION ALL BY NAME SELECT * FROM ${load_loans_master})
GROUP BY ALL
