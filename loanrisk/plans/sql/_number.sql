-- The column or variable "text" as a finite decimal number, else null.
CASE
    WHEN regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(text AS DOUBLE))
    THEN try_cast(text AS DOUBLE)
END
