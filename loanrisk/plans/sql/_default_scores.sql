-- The scored loans whose default score can be held against an outcome.
SELECT grade, term, bad, pd_score, (pd_score >= 0.5)::INT AS flagged
FROM ${_scored_book}
WHERE is_labelled AND pd_score IS NOT NULL
