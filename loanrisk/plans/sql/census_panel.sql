WITH stacked AS (
    SELECT *, regexp_matches(geo_id, '860.*US[0-9]{5}', 's') AS is_zip_area
    FROM (
        SELECT 2022 AS year, * FROM census_2022
        UNION ALL BY NAME SELECT 2023 AS year, * FROM census_2023
        UNION ALL BY NAME SELECT 2024 AS year, * FROM census_2024
    )
    QUALIFY if(bool_or(is_zip_area) OVER (PARTITION BY year), is_zip_area, contains(geo_id, 'US'))
),
areas AS (
    SELECT
        year,
        split_part(geo_id, 'US', 2) AS zip_code,
        [${_number} FOR text IN [s2503_c01_013e, s2503_c01_024e]] AS figures
    FROM stacked
    QUALIFY geo_id = max(geo_id) OVER (PARTITION BY year, zip_code)
)
SELECT
    zip_code,
    max(figures[1]) FILTER (year = 2022) AS median_income_2022,
    max(figures[2]) FILTER (year = 2022) AS housing_cost_2022,
    max(figures[1]) FILTER (year = 2023) AS median_income_2023,
    max(figures[2]) FILTER (year = 2023) AS housing_cost_2023,
    max(figures[1]) FILTER (year = 2024) AS median_income_2024,
    max(figures[2]) FILTER (year = 2024) AS housing_cost_2024
FROM areas
GROUP BY zip_code
