-- The model inputs with each label replaced by its place among those of the labelled loans.
WITH inputs AS ${_model_inputs},
labels AS (
    SELECT coalesce(list_sort(list(DISTINCT COLUMNS(*))), [])
    FROM (SELECT grade, sub_grade, home_ownership, verification_status, purpose, term
          FROM inputs WHERE is_labelled)
)
SELECT * EXCLUDE known REPLACE (
    coalesce(list_position(known.grade, grade) - 1,
        len(known.grade))::INT AS grade,
    coalesce(list_position(known.sub_grade, sub_grade) - 1,
        len(known.sub_grade))::INT AS sub_grade,
    coalesce(list_position(known.home_ownership, home_ownership) - 1,
        len(known.home_ownership))::INT AS home_ownership,
    coalesce(list_position(known.verification_status, verification_status) - 1,
        len(known.verification_status))::INT AS verification_status,
    coalesce(list_position(known.purpose, purpose) - 1,
        len(known.purpose))::INT AS purpose,
    coalesce(list_position(known.term, term) - 1,
        len(known.term))::INT AS term
)
FROM (SELECT *, (SELECT labels FROM labels) AS known FROM inputs)
