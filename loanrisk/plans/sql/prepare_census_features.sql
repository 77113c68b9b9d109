SELECT
    zip_code,
    coalesce(panel.median_income_2024, 0) AS median_income_2024,
    coalesce(housing_cost_2024, 0) AS housing_cost_2024,
    coalesce(median_income_2023 / nullif(median_income_2022, 0) - 1, 0) AS income_growth_22_23,
    coalesce(panel.median_income_2024 / nullif(median_income_2023, 0) - 1, 0) AS income_growth_23_24
FROM ${census_panel} AS panel
