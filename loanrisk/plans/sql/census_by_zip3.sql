SELECT left(zip_code, 3) AS zip_code, count(*) AS area_count, avg(COLUMNS(* EXCLUDE zip_code))
FROM ${prepare_census_features}
GROUP BY 1
